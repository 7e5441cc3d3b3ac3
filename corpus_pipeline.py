"""From raw documents to training shards, one stored table per stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.llm.decontamination import drop_contaminated
from pagepulse.llm.language import fit_language_model, held_out, identify_languages
from pagepulse.llm.language import LETTER, UNKNOWN
from pagepulse.llm.mixing import mixed_corpus
from pagepulse.llm.sharding import shard_documents
from pagepulse.llm.simhash import keep_one_of_each
from pagepulse.session import new_work_dir


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those with no text or no letter in it.

    If no label can be learned from, every text with a letter stays all the same.
    """
    network = fit_language_model(docs.filter(~held_out(docs["doc_id"])).select("text", "lang"))
    if network is None:
        return docs.filter(docs["text"].rlike(LETTER))
    return identify_languages(docs, network).filter(f"lang_pred <> '{UNKNOWN}'").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source's documents as often as its target weight asks for."""
    return mixed_corpus(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix to shards of near equal bytes."""
    return shard_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of each is written and read again."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
