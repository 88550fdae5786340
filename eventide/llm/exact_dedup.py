"""Exact duplicates by polynomial fingerprints that combine chunk by chunk."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.bloom import likely_in
from eventide.llm.stage import arrow_map, batch_limits, staged
from eventide.llm.words import LOWER, buffer_of

CHUNK = 1 << 16
#: Prime moduli below 2**31 with a base each; both hashes must agree.
FIELDS = ((2147483647, 1000003), (2147483629, 92821717))


@lru_cache(maxsize=4)
def _weights(modulus: int, base: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * base % modulus)
    return np.array(out[::-1], np.uint64)


def chunk_hash(chunk: np.ndarray, field: tuple[int, int]) -> tuple[int, int]:
    """``(length, hash)`` of up to ``CHUNK`` bytes: a polynomial in the field's base."""
    # At most 2**16 terms below 2**39 each, so the sum fits 64 bits.
    terms = (chunk.astype(np.uint64) + np.uint64(1)) * _weights(*field)[CHUNK - len(chunk):]
    return len(chunk), int(terms.sum()) % field[0]


def combine(left: tuple[int, int], right: tuple[int, int], field: tuple[int, int]) -> tuple[int, int]:
    """The hash of two stretches that follow each other, from their own hashes.

    The left hash is shifted by the right length. The operation is associative, so the
    chunks of a huge document can be hashed apart and joined in any grouping.
    """
    modulus, base = field
    return left[0] + right[0], (left[1] * pow(base, right[0], modulus) + right[1]) % modulus


def fingerprint(data: np.ndarray, fields: tuple[tuple[int, int], ...] = FIELDS) -> list[int]:
    """A hash of all of ``data`` in each field."""
    out = []
    for field in fields:
        whole = (0, 0)
        for at in range(0, len(data), CHUNK):
            whole = combine(whole, chunk_hash(data[at:at + CHUNK], field), field)
        out.append(whole[1])
    return out


def _lowered(texts: pa.Array):
    data, offsets = buffer_of(texts)
    data = LOWER[data]
    return [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def _fingerprints(fields):
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _lowered(batch.column(1))
        return pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([fingerprint(t, fields) for t in texts], pa.list_(pa.int64())),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        ], names=["id", "bytes", "mark", "sha"])
    return fn


def _chunks(fields):
    """Chunk rows of ``(id, text, bytes, mark, lead)`` where the text has that mark."""
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, numbers, parts = [], [], []
        marks, sizes = batch.column(3).to_pylist(), batch.column(2).to_pylist()
        for i, text in enumerate(_lowered(batch.column(1))):
            if len(text) == sizes[i] and fingerprint(text, fields) == marks[i]:
                for at in range(0, max(1, len(text)), CHUNK):
                    rows.append(i)
                    numbers.append(at // CHUNK)
                    parts.append(text[at:at + CHUNK].tobytes())
        own = batch.select([0, 2, 3, 4]).take(pa.array(rows, pa.int64()))
        return pa.RecordBatch.from_arrays([*own.columns, pa.array(numbers, pa.int64()), pa.array(parts, pa.binary())],
                                          names=["id", "bytes", "mark", "lead", "number", "part"])
    return fn


def _equal_to_lead(texts: DataFrame, asked: DataFrame, kind: str, fields) -> DataFrame:
    """Rows of ``asked`` (id, bytes, mark, lead) with ``same``: equal to the lead's text.

    Texts travel as chunks, and each chunk is compared with the lead's at its place, so
    neither a huge text nor a group of many copies has to fit one task. Texts that nothing
    is asked about stay where they are read.
    """
    leads = asked.select(F.col("lead").alias("id"), "bytes", "mark", "lead").distinct()
    both = asked.unionByName(leads)
    with batch_limits(texts.sparkSession):
        rows = likely_in(texts, both, "id").join(both, "id").select("id", "text", "bytes", "mark", "lead")
        chunks = staged(arrow_map(rows, _chunks(fields), f"id {kind}, bytes long, mark array<long>, lead {kind}, number long, part binary"), "exact-chunks")
    first = chunks.where("id = lead").select("bytes", "mark", "lead", "number", F.col("part").alias("lead_part"))
    return chunks.where("id != lead").join(first, ["bytes", "mark", "lead", "number"]).groupBy(
        "id", "bytes", "mark", "lead").agg(F.bool_and(F.col("part") == F.col("lead_part")).alias("same"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fields=FIELDS) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after lowering A-Z. Of equal texts the row
    with the largest id stays. Equal fingerprints only propose copies: each one's text
    is then compared with that of its group's largest id, and texts that differ after
    all form a group of their own in the next turn.

    A null text counts as empty, and empty texts are equal. Rows that repeat an id and
    its text are one document that counts as many times; an id with several texts has a
    row for each. Rows without an id are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = dict(texts.dtypes)["id"]
    with batch_limits(spark):
        rows = staged(arrow_map(texts, _fingerprints(fields), f"id {kind}, bytes long, mark array<long>, sha string"), "exact-marks")
    marks = rows.groupBy("id", "bytes", "mark", "sha").agg(F.count(F.lit(1)).alias("times"))

    key = ["id", "bytes", "mark"]
    open_, found = marks.select(key).distinct(), []
    while True:
        groups = open_.groupBy("bytes", "mark").agg(F.max("id").alias("lead"), F.count(F.lit(1)).alias("size"))
        asked = staged(open_.join(staged(groups.where("size > 1").drop("size"), "exact-leads"), ["bytes", "mark"])
                       .where("id != lead").select("id", "bytes", "mark", "lead"), "exact-asked")
        if not asked.limit(1).count():
            break
        judged = staged(_equal_to_lead(texts, asked, kind, fields), "exact-judged")
        found.append(judged.where("same").drop("same"))
        open_ = judged.where("not same").select(key)
        if not open_.limit(1).count():
            break
    copies = found[0] if found else spark.createDataFrame([], f"id {kind}, bytes long, mark array<long>, lead {kind}")
    for more in found[1:]:
        copies = copies.unionByName(more)
    named = staged(marks.join(copies, key, "left").select("id", "sha", "times", F.coalesce("lead", "id").alias("lead")), "exact-named")
    sizes = staged(named.groupBy("lead", "sha").agg(F.sum("times").alias("group_size")), "exact-sizes")
    return named.join(sizes, ["lead", "sha"]).select(
        F.col("id").alias(id_col), F.col("lead").alias("keep_id"), "group_size",
        (F.col("id") == F.col("lead")).alias("kept"), F.col("sha").alias("text_sha256"))
