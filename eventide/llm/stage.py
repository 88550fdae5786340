"""Intermediate tables and Python tasks of the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide import session


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts lineage: a lost executor costs its running tasks only, and nothing that
    was staged is computed again.
    """
    spark = df.sparkSession
    path = session.new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that tasks without Hadoop's settings find the same place."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def arrow_map(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; None gives no rows."""
    session.ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_limits(spark: SparkSession, mb: int = 16):
    """Scope in which Arrow batches hold at most about ``mb`` MB, or one row."""
    return session.conf_scope(spark, {_BATCH_BYTES: str(mb << 20)})


def keep_batches_small(spark: SparkSession, mb: int) -> None:
    """Hold the session's Arrow batches to about ``mb`` MB from now on.

    This is for tables that are returned before they are computed: Spark reads the setting
    when they are, which is after a scope has ended.
    """
    spark.conf.set(_BATCH_BYTES, str(mb << 20))
