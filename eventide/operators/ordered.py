"""Ordered scans within a key without putting the whole key into one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so
one hot run or chunk would hold a large share of the data in a single sort. These
helpers split each key into blocks that follow the order (for example ``page_seq div
4096`` or the commit hour), summarise the blocks with an aggregate (map-side combined),
carry prefix totals across blocks on the small summary, and finish each block with a
window partitioned by ``(key, block)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null; the right copies are dropped."""
    renamed = right.withColumnsRenamed({c: f"_r_{c}" for c in cols})
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    sums: Sequence[str] = (),
    carries: Sequence[str] = (),
    index: str | None = None,
) -> DataFrame:
    """Add running values per key in ``order``, inclusive of the current row.

    For each column ``c`` in ``sums`` adds ``cum_c``; for each ``c`` in ``carries`` adds
    ``carried_c``, the last non-null value so far; ``index`` names a 1-based row number.
    ``block`` must be non-decreasing along ``order`` within a key, and ``order`` must be
    a total order within a key.
    """
    keys, order = list(keys), list(order)
    ord_struct = F.struct(*[F.col(c) for c in order])
    blk = df.withColumn("_blk", block)
    aggs = [F.count(F.lit(1)).alias("_bn")]
    aggs += [F.sum(c).alias(f"_bs_{c}") for c in sums]
    aggs += [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ord_struct)).alias(f"_bl_{c}")
        for c in carries
    ]
    summary = blk.groupBy(*keys, "_blk").agg(*aggs)
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys, "_blk",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_os_{c}") for c in sums],
        *[F.last(f"_bl_{c}", ignorenulls=True).over(before).alias(f"_ol_{c}") for c in carries],
    )
    joined = join_null_safe(blk, offsets, keys + ["_blk"])
    upto = (
        Window.partitionBy(*keys, "_blk").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    if index:
        out = out.withColumn(index, F.col("_on") + F.row_number().over(
            Window.partitionBy(*keys, "_blk").orderBy(*order)))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_os_{c}") + F.coalesce(F.sum(c).over(upto), F.lit(0)))
    for c in carries:
        out = out.withColumn(
            f"carried_{c}", F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"_ol_{c}"))
        )
    drop = ["_blk", "_on"] + [f"_os_{c}" for c in sums] + [f"_ol_{c}" for c in carries]
    return out.drop(*drop)


def with_lookback(df: DataFrame, keys: Sequence[str], index: str, halo: int, tile: int = 8192) -> DataFrame:
    """Regroup rows into tiles of ``tile`` consecutive indexes per key, each preceded by
    copies of the ``halo`` rows before it, so a window partitioned by ``(keys, _tile)``
    can look back ``halo`` rows across tile edges. ``_own`` marks the original rows;
    keep only those after the window.
    """
    if halo >= tile:
        raise ValueError("halo must be smaller than the tile")
    pos = F.col(index) - 1
    t = F.floor(pos / tile)
    tiles = F.when(pos % tile >= tile - halo, F.array(t, t + 1)).otherwise(F.array(t))
    return df.withColumn("_tile", F.explode(tiles)).withColumn("_own", F.col("_tile") == t)


def tile_window(keys: Sequence[str], index: str):
    return Window.partitionBy(*keys, "_tile").orderBy(index)
