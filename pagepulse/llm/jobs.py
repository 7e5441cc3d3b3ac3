"""Runnable jobs over a folder of tables: documents, pages, embeddings and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import centroids, decontamination, language, mixing, pii, quality, repeats, sharding, simhash, warc
from pagepulse.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    archive = new_work_dir(spark, "archive")
    index = warc.write_archives(_table(spark, folder, "pages"), archive)
    return warc.read_records(index, archive, with_payload=False)


def run_language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language and score of every document."""
    return language.language_report(_table(spark, folder, "documents"))


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, eight shards of near equal bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    documents = _table(spark, folder, "documents").select("doc_id", "text", checksum)
    return sharding.shard_documents(documents).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix takes, in the order in which documents first come up."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(documents)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).cast("long").alias("taken"), "finish"
    )


def run_near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_report(_table(spark, folder, "documents"))


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages that earlier ones hold."""
    return repeats.repeat_report(_table(spark, folder, "documents"))


def run_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def run_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every usable embedding."""
    return centroids.cluster_report(_table(spark, folder, "embeddings"))
