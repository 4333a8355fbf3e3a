"""Distributed running counts, exact quantiles and average ranks.

Ordered statistics over a whole column (ranks, cumulative counts)
would need one task per group if written as a plain window. Here the distinct
values of each group are cut into value buckets at approximate quantile
boundaries; each bucket is ordered on its own task, and bucket totals - a
table of at most ``buckets`` rows per group - give the offsets. By default there
are as many buckets as shuffle partitions. The results are exact: the approximate
boundaries only decide which task a value lands on.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Approximate quantiles are off by one part in so many at most; a quantile is looked for within five such parts.
_ACCURACY = 10000
_RANGE = 5 / _ACCURACY


def _bounds_below(bounds: Column, value: Column, most: int) -> Column:
    """How many of the ascending ``bounds``, at most ``most``, are below a value, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < value, at + step).otherwise(at))


def running_counts(levels: DataFrame, keys: list[str], value: str, weight: str | None,
                   descending: bool = False, buckets: int | None = None,
                   tiebreak: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``before`` and ``through``: total weight of rows ordered strictly before
    each row, and including it, within its key group.

    Rows are ordered by ``value`` (then ``tiebreak``); the order must be total,
    e.g. one row per distinct value. ``weight`` None counts each row as 1.
    Each column in ``extra`` gets its own running total ``through_<name>``.
    """
    keys = list(keys)
    buckets = buckets or max(2, int(levels.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    w = F.col(weight) if weight else F.lit(1)
    x = levels.withColumn("_w", w).withColumn(
        "_ov", (-F.col(value) if descending else F.col(value)).cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    bound_agg = F.percentile_approx("_ov", probs, 10000).alias("_bounds")
    bounds = x.groupBy(*keys).agg(bound_agg) if keys else x.agg(bound_agg)
    x = x.join(F.broadcast(bounds), keys, "inner") if keys else x.crossJoin(F.broadcast(bounds))
    x = x.withColumn("_bucket", _bounds_below(F.col("_bounds"), F.col("_ov"), buckets)).drop("_bounds")
    totals = x.groupBy(*keys, "_bucket").agg(F.sum("_w").alias("_bt"), *[F.sum(c).alias(f"_bt_{c}") for c in extra])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
                            *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in extra])
    order = [F.col(value).desc() if descending else F.col(value).asc()] + [F.col(c) for c in tiebreak]
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    x = x.join(offsets, keys + ["_bucket"], "inner")
    for c in extra:
        x = x.withColumn(f"through_{c}", F.col(f"_off_{c}") + F.sum(c).over(within)).drop(f"_off_{c}")
    return (x.withColumn("through", F.col("_off") + F.sum("_w").over(within))
            .withColumn("before", F.col("through") - F.col("_w"))
            .drop("_ov", "_bucket", "_off", "_w"))


def value_levels(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per group and distinct non-NULL value with its row count ``w``."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("w")))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns keys, n and one column per entry of ``probs``. Equals Spark's
    ``percentile`` and DuckDB's ``quantile_cont``. A first pass finds a narrow range
    around each quantile, a second one counts the values inside it one by one and
    those of each gap between ranges together, so few values are ever ordered.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    edges = [min(1.0, max(0.0, p + side * _RANGE)) for side in (-1, 1) for p in probs.values()]
    found = F.percentile_approx("_v", edges, _ACCURACY)
    ranges = rows.groupBy(*keys).agg(F.slice(found, 1, len(probs)).alias("_low"), F.slice(found, len(probs) + 1, len(probs)).alias("_high"))
    rows = rows.join(F.broadcast(ranges), keys) if keys else rows.crossJoin(F.broadcast(ranges))
    inside = [F.col("_v").between(F.col("_low")[i], F.col("_high")[i]) for i in range(len(probs))]
    gap = [(F.col("_high")[i] < F.col("_v")).cast("int") for i in range(len(probs))]
    levels = rows.groupBy(*keys, F.when(reduce(or_, inside), F.col("_v")).alias("_point"), reduce(add, gap).alias("_gap")).agg(
        F.count(F.lit(1)).alias("_w"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    group = Window.partitionBy(*keys)
    levels = (levels.withColumn("_through", F.sum("_w").over(group.orderBy("_least").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.sum("_w").over(group)))
    before = F.col("_through") - F.col("_w")

    def at(rank: Column) -> Column:
        """The value at a rank, if it is here; a range's neighbours are the ends of the gaps beside it."""
        known = (F.when((rank == before) | (F.col("_least") == F.col("_most")), F.col("_least")).when(rank == F.col("_through") - 1, F.col("_most"))
                 .otherwise(F.raise_error(F.lit("a quantile lies outside its range")).cast("double")))
        return F.max(F.when((before <= rank) & (rank < F.col("_through")), known))

    aggs = []
    for i, p in enumerate(probs.values()):
        h = (F.col("n") - 1) * F.lit(float(p))
        aggs += [at(F.floor(h)).alias(f"_lo_{i}"), at(F.ceil(h)).alias(f"_hi_{i}"), F.max(h - F.floor(h)).alias(f"_f_{i}")]
    grouped = levels.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
    return grouped.select(*keys, "n", *[(F.col(f"_lo_{i}") + F.col(f"_f_{i}") * (F.col(f"_hi_{i}") - F.col(f"_lo_{i}"))).alias(name)
                                        for i, name in enumerate(probs)])


def average_ranks(df: DataFrame, keys: list[str], value: str, buckets: int | None = None) -> DataFrame:
    """Per group and distinct value: its 1-based rank, ties averaged."""
    rc = running_counts(value_levels(df, keys, value), keys, value, "w", buckets=buckets)
    return rc.select(*keys, value, (F.col("before") + (F.col("w") + 1) / 2.0).alias("rank"))


def unpivot(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name",
            value: str = "value", cast: str | None = "double") -> DataFrame:
    """Long form (ids..., name, value) of several columns, NULLs kept."""
    cols = [(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in columns]
    return df.select(*ids, *cols).unpivot(list(ids), list(columns), name, value)
