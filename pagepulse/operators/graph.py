"""Connected components, and clusters of users who created the same titles.

Components come from alternating two steps on the edge list.  The large-star
step links every larger neighbour of a node to the least node next to it; the
small-star step does the same for the node and its smaller neighbours.  The
edges end as one star per component around its least node.  The number of
rounds grows with the logarithm of the longest chain, and each round cuts the
lineage with a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.session import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Edges (a, b) with a > b, after one large-star or small-star step."""
    if large:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = both.join(least, "a")
    if large:
        moved = linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least reachable node) of every node in two-column ``edges``.

    Edges have no direction; repeated edges and loops change nothing, and edges
    with a null end are left out.  A node that only has a loop is a component.
    """
    one, two = edges.columns
    given = edges.select(F.col(one).alias("x"), F.col(two).alias("y")).dropna()
    alone = given.filter(F.col("x") == F.col("y")).select(F.col("x").alias("a"))
    links = given.filter(F.col("x") != F.col("y")).select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    current = stored(links.distinct(), "edges")
    state = None
    while True:
        found = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        current = stored(_star(_star(current, large=True), large=False), "edges")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("a")).unionAll(alone).distinct().join(current, "a", "left_anti")
    return stars.unionAll(roots.select(F.col("a").alias("node"), F.col("a").alias("component")))


def title_links(events: DataFrame) -> DataFrame:
    """Links (user_id, first_user) through titles created on two or more domains.

    All creators of such a title are connected, so each is linked to the least
    of them; no pairs of users are listed.
    """
    rows = events.filter((F.col("user_id") != 0) & F.col("page_title").isNotNull()).select(
        "user_id", "page_title", "domain"
    )
    shared = (
        rows.groupBy("page_title")
        .agg(F.min("user_id").alias("first_user"), F.min("domain").alias("one"), F.max("domain").alias("other"))
        .filter(F.col("one") != F.col("other"))
        .select("page_title", "first_user")
    )
    return rows.select("user_id", "page_title").join(shared, "page_title").select("user_id", "first_user").distinct()


def cross_domain_title_components(events: DataFrame) -> DataFrame:
    """Users in components of two or more users, with component and size."""
    comps = connected_components(title_links(events)).withColumnRenamed("node", "user_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").filter(F.col("size") >= 2).select(
        "user_id", "component", "size"
    )
