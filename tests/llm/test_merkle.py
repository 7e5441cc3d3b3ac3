"""Roots, paths and log positions against a plain tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pagepulse.llm.merkle import append_log, fold_path, log_position, prove_rows, row_digest, siblings


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels of a plain tree, from the leaves to the root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 100, 511, 512])
def test_every_node_stands_where_its_position_says(leaves):
    height = next(h for h in range(4) if 8**h >= leaves)
    nodes = [digest(str(i)) for i in range(leaves)]
    log = append_log(nodes, height)
    tree = levels(nodes)
    assert len(log) == sum(map(len, tree)) and log[-1] == tree[-1][0]
    for level, row in enumerate(tree):
        for i, node in enumerate(row):
            assert log[log_position(level, i, leaves, height)] == node


def plain_proofs(rows):
    """(tree, leaf digest) to subroot, root and joined siblings."""
    trees = {}
    for tree, key, leaf in rows:
        trees.setdefault(tree, []).append((key, leaf))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: levels([leaf for _, leaf in sorted(trees[t])]) for t in names}
    top = levels([built[t][-1][0] for t in names])

    def beside(tree, i):
        out = []
        for row in tree[:-1]:
            out += [n for j, n in enumerate(row[i // 8 * 8 : i // 8 * 8 + 8]) if j != i % 8]
            i //= 8
        return out

    return {
        (t, leaf): (built[t][-1][0], top[-1][0], "".join(beside(built[t], i) + beside(top, k)))
        for k, t in enumerate(names)
        for i, (_, leaf) in enumerate(sorted(trees[t]))
    }


def test_proofs_equal_a_plain_tree_and_notice_changes(spark):
    sizes = {None: 1, "": 9, "a": 700, "é": 8, "z": 4200, **{f"t{i}": 1 for i in range(9)}}
    rows = [(tree, i * 7 % 5003, digest(f"{tree}{i}")) for tree, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, key long, digest string").withColumn("row", F.struct("tree", "key"))
    proved = prove_rows(leaves.repartition(7), ["key"]).select(
        "row.*", "digest", "subroot", "root", siblings(F.col("path")).alias("siblings"),
        fold_path(F.col("digest"), F.col("path")).alias("folded"), fold_path(F.lit(digest("other")), F.col("path")).alias("other"),
    )
    found = proved.collect()
    assert {(r["tree"], r["digest"]): (r["subroot"], r["root"], r["siblings"]) for r in found} == plain_proofs(rows)
    assert len(found) == len(rows) and all(r["folded"] == r["root"] != r["other"] for r in found)


def test_single_leaves_repeated_rows_and_empty_tables(spark):
    def proofs(rows):
        leaves = spark.createDataFrame(rows, "tree string, key long, digest string").withColumn("row", F.col("key"))
        return prove_rows(leaves, ["key"]).collect()

    alone = proofs([(None, None, digest("a"))])
    assert [(r["subroot"], r["root"], r["path"]) for r in alone] == [(digest("a"), digest("a"), [])]
    twice = proofs([("x", 1, digest("a"))] * 3)
    assert len(twice) == 3 and {r["root"] for r in twice} == {digest(digest("a") * 3)}
    assert proofs([]) == []


def test_a_row_digest_tells_nulls_empty_texts_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("abc", None), ("abc", ""), (None, "abc"), ("é", "-")], "x string, y string")
    found = [r[0] for r in rows.select(row_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(found)) == 6
    assert found[2] == digest("3:abc-") and found[5] == digest("2:é1:-")
