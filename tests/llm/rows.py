"""Small tables of documents for the text preparation tests.  All texts are made up."""

import os

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
CLASHING = (
    "size", "shard", "slot", "weight", "group", "member", "before", "key", "target", "source_size", "passes", "finish",
    "code", "item", "component_id", "mask", "bits", "n", "lang_pred", "score", "findings", "held_out", "a", "b", "node",
)

PROSE = (
    "the miller carried nine sacks of barley over the old stone bridge before the rain came down on the valley "
    "and nobody in the village had seen the river rise so quickly in a single autumn afternoon"
)


def documents(spark, texts, source="web"):
    """A documents table of the texts, with ids from 1."""
    rows = [(i, t, "en", source, len(t or "")) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_documents(spark):
    """Nulls in every column, blank and long texts, ties, a repeated row, and columns with clashing names."""
    rows = [
        (1, PROSE, "en", "web", 10),
        (2, PROSE, "en", "web", 10),
        (3, None, "en", "web", None),
        (4, "", None, None, 0),
        (5, " \n\t ", "de", "books", 4),
        (6, "Straße \U0001f600 ütf", "de", None, 12),
        (7, "word " * 40000, None, "books", 200000),
        (8, "7" * 100000, "en", "web", 100000),
        (9, "short", "en", "web", 5),
        (9, "short", "en", "web", 5),
        (None, "no id here", "en", "web", 10),
    ]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    return frame.selectExpr("*", *(f"'own' AS `{name}`" for name in CLASHING))


def empty_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def table(spark, name, folder="sf0.001"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))


def ids(frame):
    return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))
