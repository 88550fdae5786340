"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.bpe import decode_ids, encode_texts
from eventide.llm.decontaminate import benchmark_overlaps
from eventide.llm.exact_dedup import exact_duplicates
from eventide.llm.language_model import held_out, score_texts, train
from eventide.llm.lexical_search import search
from eventide.llm.licenses import BASE_RULES, find_licenses
from eventide.llm.mixing import mixture, word_count
from eventide.llm.near_dedup import near_duplicates
from eventide.llm.quality import grade_documents, train_quality
from eventide.llm.secrets import find_secrets, span_text
from eventide.llm.shards import write_shards
from eventide.llm.stage import staged
from eventide.llm.url_filter import judge_urls

#: Host, path and verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose two-word shingle sets are at least 80% alike."""
    return near_duplicates(_table(spark, tables, "documents"), words=2)


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_duplicates(_table(spark, tables, "documents"))


def quality_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings from the label table: 0 toxic, 1 of low quality, 2 good."""
    labels = _table(spark, tables, "labels")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when((F.col("toxic") == 0) & (F.col("quality") == 1), 2).alias("grade"))


def graded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``docs`` graded by a model that is fitted on the rated documents of ``tables``."""
    model = train_quality(_table(spark, tables, "documents"), quality_ratings(spark, tables), top=2)
    return grade_documents(docs, model)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document and its chances of being at least fair or good."""
    return graded(spark, _table(spark, tables, "documents"), tables).select(
        "doc_id", "expected_grade", F.col("tails")[0].alias("p_not_toxic"), F.col("tails")[1].alias("p_good"), "accepted")


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with their chances in a mixture of smoother source and language shares.

    The topic marginal keeps the shares of layouts (tables, lists, prose) as they are.
    """
    layout = F.when(F.contains("text", F.lit(" | ")), "table").when(F.contains("text", F.lit("\n- ")), "list").otherwise("prose")
    shares = docs.withColumn("_layout", layout)
    return mixture(shares, {"source": None, "lang": None, "_layout": {}}, word_count(F.col("text"))).drop("_layout")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Weight and sampling probability of every document, and whether it is sampled."""
    return mixed(_table(spark, tables, "documents")).select("doc_id", "source", "lang", "weight", "probability", "sampled")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts per base kind and a digest of the base spans."""
    found = find_secrets(_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document, with the places of the base phrases."""
    found = find_licenses(_table(spark, tables, "documents"))
    # The base phrases have the lowest priority to themselves.
    base = found.withColumn("base", F.filter("matches", lambda m: m["priority"] == BASE_RULES[0].priority))
    labels = F.array_distinct(F.col("base.label"))
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"), F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("labels", labels)), ",").alias("labels"), "score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that each document holds, and whether it holds any."""
    found = benchmark_overlaps(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "items", (F.size("items") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by a rule or through its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables, "pages"), rules).select("page_id", "host", "path", "rule", "verdict", "alias_of")


def sharded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards below the shared folder; one row per sequence.

    ``tokenizer`` is a rank file, by default the 50k byte-level one in the folder that
    the environment variable ``TOKENIZER_DIR`` names. Only the driver reads it.
    """
    ranks = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    return write_shards(docs, ranks, session.new_work_dir(docs.sparkSession, "token-shards"))


def token_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as tokens in a shuffled training order: where each sequence lies."""
    return sharded(_table(spark, tables, "documents"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of all documents under a model of those not held out."""
    docs = _table(spark, tables, "documents").select("doc_id", "text").withColumn("held_out", held_out("doc_id"))
    model = train(docs.where("not held_out"), session.new_work_dir(spark, "language-model"))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_digests(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """How many byte-pair tokens each document has, with digests of them and of the text they decode to.

    ``tokenizer`` is a ``tokenizer.json``, by default the 50k byte-level one in the folder
    that ``TOKENIZER_DIR`` names. The encoded documents are written as a table first.
    """
    content = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")
    coded = staged(encode_texts(_table(spark, tables, "documents"), content), "token-ids")
    return decode_ids(coded, content).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
