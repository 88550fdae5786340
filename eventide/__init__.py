"""eventide: Spark jobs for landing, loading and monitoring cursor-paginated JSON event feeds.

Landed feed responses (one row per fetched page) are unwrapped, validated, clipped to
their time chunk, deduplicated by event id and appended to a Parquet event store. The
commit log written by the loader drives progress, throughput and completion reports.
Every operator is a ``DataFrame -> DataFrame`` function so that batch jobs, streaming
``foreachBatch`` bodies and ad-hoc reports share one implementation.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
