"""Rows that may have a partner, told apart where they are read."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.stage import arrow_map

#: Largest filter, in bits: 32 MB. More keys than it suits only let more rows through.
MOST_BITS = 28


def likely_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among those of ``keys``, and a few others.

    A Bloom filter of the keys goes to every task, so a join that follows shuffles the rows
    with a partner and hardly any without. Each key sets two bits of about 16 for it.
    """
    size = min(MOST_BITS, max(10, math.ceil(math.log2(16 * keys.count() + 1))))
    mask = F.lit((1 << size) - 1)
    places = lambda key: F.array(key.bitwiseAND(mask), F.shiftrightunsigned(key, 32).bitwiseAND(mask))
    set_ = keys.select(F.explode(places(F.xxhash64(column))).alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()  # a row for each 64 bits at most
    words = np.zeros(1 << size >> 6, np.int64)
    words[set_["word"].to_numpy()] = set_["bits"].to_numpy()
    shared = df.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        key, keep = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64), True
        for at in (key, key >> np.uint64(32)):
            at = at & np.uint64((1 << size) - 1)
            keep = keep & (shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return batch.select(range(batch.num_columns - 1)).filter(pa.array(keep))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    return arrow_map(df.withColumn("_key", F.xxhash64(column)), fn, fields)
