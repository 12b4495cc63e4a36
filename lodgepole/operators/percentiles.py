"""Exact and approximate per-group quantiles that never hold a whole group in one task.

`exact_group_stats` computes interpolated quantiles (the continuous percentile: value at
0-based rank q x (n - 1), linear between neighbours) from a table of (group, value, count)
pairs, so repeated values collapse before the shuffle.  Values that differ by less than a
thousandth form a part.  The row counts of a group's parts tell which of them hold a wanted rank,
and only those are sorted, each on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts per factor of e; more of them make each smaller.
PARTS = 1000


def _part(value: Column) -> Column:
    """Number of a value's part, which never falls as values grow; NaN is the greatest value."""
    number = F.signum(value) * F.floor(F.log1p(F.abs(value)) * PARTS)
    return F.when(F.isnan(value), F.lit(float("inf"))).otherwise(number)


def exact_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    mean_name: str = "mean",
    rows_name: str = "rows",
) -> DataFrame:
    """Per group of `keys`: mean of non-NULL `value`, exact quantiles, and the row count.

    NULL key values form their own groups.  The row count includes rows whose value is
    NULL; the mean and quantiles skip them and are NULL when a group has no value.
    Output columns: *keys, mean_name, *quantiles, rows_name.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_part", _part(F.col(value)))

    # From here to the choice of parts, a group has one row per part; NULL values are part NULL.
    sizes = counted.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size"), F.sum(F.col(value) * F.col("_n")).alias("_sum"))
    size = F.when(F.col("_part").isNotNull(), F.col("_size"))
    by_group = Window.partitionBy(*keys)
    placed = sizes.select(
        *[F.col(key).alias(f"_of_{key}") for key in keys],
        F.col("_part").alias("_of_part"),
        (F.sum(size).over(by_group.orderBy(F.col("_part").asc_nulls_first())) - size).alias("_before"),
        size.alias("_size"),
        F.sum(size).over(by_group).alias("_valued"),
        F.sum("_size").over(by_group).alias("_rows"),
        F.sum("_sum").over(by_group).alias("_total"),
    )

    def position(q: float) -> Column:
        return F.lit(float(q)) * (F.col("_valued") - F.lit(1))

    wanted = F.col("_valued").isNull()  # a group without values keeps its only part
    for q in quantiles.values():
        wanted |= (F.ceil(position(q)) >= F.col("_before")) & (F.floor(position(q)) < F.col("_before") + F.col("_size"))
    same = [F.col(name).eqNullSafe(F.col(of)) for name, of in [*((key, f"_of_{key}") for key in keys), ("_part", "_of_part")]]
    in_part = Window.partitionBy(*keys, "_part").orderBy(value)
    ranked = counted.join(placed.where(wanted), same).withColumn("_upto", F.col("_before") + F.sum("_n").over(in_part))

    aggs = [F.max("_rows").alias(rows_name), (F.max("_total") / F.max("_valued")).alias(mean_name)]
    for name, q in quantiles.items():
        pos = position(q)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            # A (value, _n) row covers the 0-based ranks _upto - _n .. _upto - 1.
            covers = (F.col("_upto") - F.col("_n") <= rank) & (rank < F.col("_upto"))
            aggs.append(F.max(F.when(covers, F.col(value))).alias(f"_{name}_{side}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_frac"))
    grouped = ranked.groupBy(*keys).agg(*aggs)

    quantile_cols = []
    for name in quantiles:
        lo, hi, frac = (F.col(f"_{name}_{s}") for s in ("lo", "hi", "frac"))
        quantile_cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return grouped.select(*keys, mean_name, *quantile_cols, rows_name)


def approx_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
    mean_name: str = "mean",
    rows_name: str = "rows",
) -> DataFrame:
    """As exact_group_stats, but quantiles come from Spark's mergeable quantile sketch.

    The sketch keeps at most O(accuracy) entries per group, merges map-side, and returns
    one of the group's values whose rank error is at most n / accuracy.
    """
    probs = [float(q) for q in quantiles.values()]
    grouped = df.groupBy(*keys).agg(
        F.avg(value).alias(mean_name),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
        F.count(F.lit(1)).alias(rows_name),
    )
    quantile_cols = [F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    return grouped.select(*keys, mean_name, *quantile_cols, rows_name)
