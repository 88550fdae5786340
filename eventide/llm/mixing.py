"""Sampling documents so that tokens meet target shares of several attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.stage import staged
from eventide.operators.sizing import broadcast_if_small

#: Most sweeps over all attributes, and the relative error that ends them sooner.
SWEEPS, CLOSE = 40, 1e-4


def word_count(text: Column) -> Column:
    """Number of stretches between single spaces, the usual token estimate; 0 for null."""
    return F.coalesce(F.when(text == "", 0).otherwise(F.size(F.split(text, " ", -1))), F.lit(0)).cast("long")


def target_shares(cells: DataFrame, by: str, wanted: Mapping[str, float] | None, temper: float) -> DataFrame:
    """``(by, share)`` for every value in ``cells``; the shares add up to 1.

    Without ``wanted`` each value's own share of the tokens is raised to the power
    ``temper``, which lifts rare values. With it, values that it does not name keep
    their own shares and the named ones divide the rest in proportion.
    """
    own = staged(cells.groupBy(by).agg(F.sum("tokens").alias("own")), "mixing-own")
    if wanted is None:
        raw = own.select(by, F.pow("own", F.lit(temper)).alias("share"))
    else:
        asked = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in wanted.items()], f"{by} string, asked double")
        named = own.join(asked, by, "left")
        sums = named.agg(F.sum("asked"), F.sum(F.when(F.col("asked").isNotNull(), F.col("own")))).first()
        scale = (sums[1] or 0) / (sums[0] or 1)
        raw = named.select(by, F.coalesce(F.col("asked") * scale, "own").alias("share"))
    total = raw.agg(F.sum("share")).first()[0] or 1
    return staged(raw.select(by, (F.col("share") / total).alias("share")), "mixing-targets")


def raked(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """``cells`` with ``mass``: token shares fitted to all targets in turns.

    Each turn scales the masses so that one attribute meets its target shares; the turns
    repeat until all attributes do (iterative proportional fitting). The result is the
    mixture closest to the corpus that meets the targets. When no mixture of the cells
    at hand can, for want of some combination, the last sweep's masses are returned,
    which meet the attribute fitted last.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    now = staged(cells.withColumn("mass", F.col("tokens") / total), "mixing-mass")
    for _ in range(SWEEPS):
        worst = F.lit(0.0)
        step = now.withColumn("off", worst)
        for by, target in targets.items():
            factor = step.groupBy(by).agg(F.sum("mass").alias("sum")).join(target, by).select(
                by, (F.col("share") / F.col("sum")).alias("factor"))
            step = step.join(factor, by).withColumns({
                "mass": F.col("mass") * F.col("factor"), "off": F.greatest("off", F.abs(F.col("factor") - 1))}).drop("factor")
        now = staged(step, "mixing-mass")
        if (now.agg(F.max("off")).first()[0] or 0) < CLOSE:
            break
        now = now.drop("off")
    return now.drop("off")


def mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | None], tokens: Column, id_col: str = "doc_id",
            temper: float = 0.7, seed: int = 0, budget: float = 1.0) -> DataFrame:
    """``docs`` with ``weight``, ``probability`` and ``sampled``.

    ``targets`` names the attribute columns, each with the token shares wanted per value
    or None (see ``target_shares``). ``weight`` is how many times its present share of
    tokens a document's combination of values should have. A mixture of ``budget`` times
    the corpus' tokens takes a document ``budget * weight`` times. The sample repeats
    none: that number is the ``probability``, and from 1 on the document is kept. So a rare
    value costs the others nothing, and the sample falls short of the budget, and of the
    shares of lifted values, by the repeats alone. A document is sampled by a hash of its
    id and ``seed``: the same for each run, and for rows that repeat an id.

    A null attribute counts as the value ``""``. Documents without tokens have no weight
    in the shares; they get the probability of their combination, or 0 if it has no
    tokens at all. Other columns are kept; those with one of the three names are
    replaced.
    """
    base = docs.drop("weight", "probability", "sampled")
    names = {by: f"_mix{k}" for k, by in enumerate(targets)}
    keyed = base.withColumns({k: F.coalesce(F.col(by).cast("string"), F.lit("")) for by, k in names.items()})
    cells = staged(keyed.groupBy(*names.values()).agg(F.sum(tokens).alias("tokens")).where("tokens > 0"), "mixing-cells")
    fitted = raked(cells, {k: target_shares(cells, k, targets[by], temper) for by, k in names.items()})
    total = fitted.agg(F.sum("tokens")).first()[0] or 1
    chances = fitted.select(*names.values(), (F.col("mass") / F.col("tokens") * total).alias("weight")).withColumn(
        "probability", F.least(F.lit(1.0), F.col("weight") * budget))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return keyed.join(broadcast_if_small(chances), list(names.values()), "left").drop(*names.values()).withColumns({
        "weight": F.coalesce("weight", F.lit(0.0)), "probability": F.coalesce("probability", F.lit(0.0)),
    }).withColumn("sampled", draw < F.col("probability"))
