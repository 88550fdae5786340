"""Taking loaded pages back out of an event store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import dedupe as D
from eventide.operators import store as S
from eventide.operators.sizing import broadcast_if_small

CHANGES_SCHEMA = "event_id string, action string, page_id long, pos int, timestamp_ms long, payload string, batch_id long"


def withdraw_pages(store: S.EventStore, pages: DataFrame, faulty: DataFrame) -> DataFrame:
    """Undo what the pages named by ``faulty`` (page_id) added to ``store``; returns what changed.

    ``pages`` are the landed pages that one load brought into the store. An appended event whose
    winning copy lies on a faulty page is 'replaced' by the winner among the sound copies,
    with its page_id, pos and timestamp_ms, or 'removed' if there is none. Rows of the
    store's base stay. The new rows and the list of withdrawn pages, which later loads skip,
    appear in one step; so withdrawing again changes nothing, and an interrupted run neither.
    The page log stays as the record of what was loaded.
    """
    spark, marks = store.spark, store.folder("withdrawn")
    store.sound(faulty.select("page_id").distinct()).write.parquet(marks)
    bad = spark.read.schema("page_id long").parquet(marks)
    if not bad.count():
        return spark.createDataFrame([], CHANGES_SCHEMA)
    _, kept = S.stage_pages(store.sound(pages), store.folder("stage"))
    copies = kept.join(broadcast_if_small(bad.withColumn("bad", F.lit(True))), "page_id", "left")
    # Few events lie on faulty pages, and only their copies are compared.
    hit = copies.where("bad").select("event_id").distinct()
    sound = F.when(F.col("bad").isNull(), F.struct(*D.ARRIVAL, "timestamp_ms", "payload"))
    settled = copies.join(broadcast_if_small(hit), "event_id", "left_semi").groupBy("event_id").agg(
        F.min(F.struct(*D.ARRIVAL, "bad")).alias("first"), F.min(sound).alias("next")).where("first.bad")
    changes = store.folder("stage")
    store.appended().select("event_id", "batch_id").join(settled, "event_id").select(
        "event_id", F.when(F.col("next").isNull(), "removed").otherwise("replaced").alias("action"),
        "next.page_id", "next.pos", "next.timestamp_ms", "next.payload", "batch_id").write.parquet(changes)
    changed = spark.read.schema(CHANGES_SCHEMA).parquet(changes)
    touched = [r.batch_id for r in changed.select("batch_id").distinct().collect()]
    parts = []
    for part in store.parts():
        if part.get("data") and any(low <= b <= high for b in touched for low, high in part["batches"]):
            rows = spark.read.schema(S.STORE_SCHEMA).parquet(part["data"])
            new = changed.select("event_id", "action", F.col("timestamp_ms").alias("new_ts"), F.col("payload").alias("new_payload"))
            replaced = F.col("action").isNotNull()
            part = {**part, "data": store.folder("data")}
            # The changes carry payloads, so Spark decides by their bytes whether to broadcast them.
            rows.join(new, "event_id", "left").where("action is null or action = 'replaced'").select(
                "event_id", F.when(replaced, F.col("new_ts")).otherwise(F.col("timestamp_ms")).alias("timestamp_ms"),
                F.when(replaced, F.col("new_payload")).otherwise(F.col("payload")).alias("payload"),
                "ingested_at", "batch_id").write.parquet(part["data"])
        parts.append(part)
    store.publish([*parts, {"batches": [], "withdrawn": marks}])
    return changed
