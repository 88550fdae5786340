"""The stages one after another, over a copy of the tables with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_good_single_clean_documents(spark):
    tables = data_dir("odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, toxic = docs.columns, {r.doc_id for r in spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").collect()}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables).cache()
        assert after.columns == columns and after.count() <= docs.count()
        assert after.exceptAll(docs).count() == 0
        kept.append({r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    assert len(kept[0] & toxic) < len(toxic) / 4 and len(kept[0]) > 600
    assert len(kept[2]) > 0.9 * len(kept[1]) and len(kept[3]) > 0.2 * len(kept[2])


def test_columns_named_like_an_added_one_come_through(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    own = {name: F.concat(F.lit(f"{name} "), "doc_id") for name in ("accepted", "items", "weight", "probability", "sampled", "kept", "key")}
    docs = docs.withColumns(own).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns and after.exceptAll(docs).count() == 0 < after.count()


def test_empty_tables_stay_empty(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_run_lists_every_sequence(spark):
    rows = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and len(rows) > 10
