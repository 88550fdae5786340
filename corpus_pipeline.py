"""From raw documents to token shards for training, as stages that each leave a table.

Every stage takes the documents that the one before kept and returns those it keeps,
with the same columns; the last writes the shards and returns where each sequence lies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.llm import jobs
from eventide.llm.decontaminate import benchmark_overlaps
from eventide.llm.near_dedup import near_duplicates
from eventide.operators.sizing import broadcast_if_small


#: Columns of documents that the stages read.
READ = {"doc_id", "text", "source", "lang"}


def kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents that meet ``condition`` on the columns that ``judge`` adds.

    Columns that no stage reads have other names meanwhile, so they may be called like an
    added one.
    """
    names = {c: c if c in READ else f"_kept{k}" for k, c in enumerate(docs.columns)}
    judged = judge(docs.toDF(*names.values())).where(condition)
    return judged.select(*[F.col(name).alias(c) for c, name in names.items()])


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are likelier good than fair or toxic."""
    return kept(docs, lambda some: jobs.graded(spark, some, tables), "accepted")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares four in five of its five-word shingles.

    Rows that repeat an id stay or go together; those without an id stay.
    """
    surplus = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(broadcast_if_small(surplus), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return kept(docs, lambda some: benchmark_overlaps(some, benchmark), "size(items) = 0")


def balanced_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A sample with smoother shares of sources and languages."""
    return kept(docs, jobs.mixed, "sampled")


def training_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token shards in training order."""
    return jobs.sharded(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixture", balanced_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents below ``tables``; each result is written as
    Parquet below the shared folder and read again, so a lost executor costs one stage
    at most."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = session.new_work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
