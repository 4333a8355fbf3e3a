"""Model datasets: monthly sequences, static vectors, scaling, encodings and splits.

Assignments to splits and folds are a deterministic function of the borrower
id and a seed (xxhash64), independent of input order and partitioning. Ranks
inside each label come from the bucketed prefix sum, so no task ever holds a
whole class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borrowscope.functions.prefix import running_counts

SEQUENCE_FEATURES = ["monthly_inflow", "monthly_outflow", "net_cashflow", "average_balance", "transaction_count"]
STATIC_FEATURES = ["average_inflow", "average_outflow", "average_balance", "loan_amount"]
SEQUENCE_LENGTH = 12


def _zero(c: str) -> Column:
    return F.lit(0).cast("bigint") if c == "transaction_count" else F.lit(0.0)


def temporal_sequences(monthly: DataFrame, labels: DataFrame, n: int = SEQUENCE_LENGTH,
                       features: list[str] = SEQUENCE_FEATURES) -> DataFrame:
    """Calendar window of n months ending at each borrower's last month; gaps zero-filled."""
    last = monthly.groupBy("borrower_id").agg(F.max("month").alias("_last"))
    spine = last.select("borrower_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("step"), "_last") \
        .withColumn("month", F.add_months(F.col("_last"), F.col("step") - (n - 1))).drop("_last")
    obs = monthly.select("borrower_id", "month", *features).withColumn("_obs", F.lit(1))
    seq = spine.join(obs, ["borrower_id", "month"], "left")
    return (seq.join(labels.select("borrower_id", F.col("defaulted").alias("label")), "borrower_id", "left")
            .select("borrower_id", F.col("step").cast("int"), "month",
                    F.coalesce("_obs", F.lit(0)).cast("int").alias("observed"),
                    *[F.coalesce(F.col(c), _zero(c)).alias(c) for c in features], "label"))


def recent_sequences(monthly: DataFrame, n: int = SEQUENCE_LENGTH, features: list[str] = SEQUENCE_FEATURES) -> DataFrame:
    """Last n observed months, gaps skipped, left-padded; latest month is step n-1.

    The window runs over one borrower's month rows, at most one per calendar
    month, so its size does not grow with transaction volume.
    """
    r = F.row_number().over(Window.partitionBy("borrower_id").orderBy(F.col("month").desc()))
    recent = monthly.select("borrower_id", "month", *features, r.alias("_r")).where(F.col("_r") <= n) \
        .withColumn("step", (F.lit(n) - F.col("_r")).cast("int")).drop("_r")
    spine = monthly.select("borrower_id").distinct().select(
        "borrower_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("step"))
    seq = spine.join(recent, ["borrower_id", "step"], "left")
    return seq.select("borrower_id", F.col("step").cast("int"), "month",
                      F.col("month").isNotNull().cast("int").alias("observed"),
                      *[F.coalesce(F.col(c), _zero(c)).alias(c) for c in features])


def zscore_fit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Population mean and std per column; scale = std, or 1 when std is 0."""
    stats = df.agg(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"),
                              F.avg(F.col(c).cast("double")).alias("mean"),
                              F.stddev_pop(F.col(c).cast("double")).alias("std")).alias(c) for c in columns])
    rows = stats.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("s")).select("s.*")
    return rows.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def zscore_apply(df: DataFrame, fit: DataFrame, columns: list[str]) -> DataFrame:
    """Apply a fit table: x -> (x - mean)/scale, via a one-row broadcast of the fit."""
    wide = fit.groupBy().pivot("column_name", columns).agg(F.first(F.struct("mean", "scale")))
    j = df.crossJoin(F.broadcast(wide.select(*[F.col(c).alias(f"_fit_{c}") for c in columns])))
    return j.select(*[c for c in df.columns if c not in columns],
                    *[((F.col(c) - F.col(f"_fit_{c}.mean")) / F.col(f"_fit_{c}.scale")).alias(c) for c in columns])


def one_hot_long(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Long one-hot form: one row per id, column and sorted category of that column."""
    long = df.select(id_col, *columns).unpivot([id_col], columns, "column_name", "v")
    cats = long.where(F.col("v").isNotNull()).select("column_name", F.col("v").alias("category")).distinct()
    j = long.join(cats, "column_name", "inner")
    return j.select(id_col, "column_name", "category",
                    F.concat(F.col("column_name"), F.lit("_"), F.col("category")).alias("feature"),
                    F.coalesce((F.col("v") == F.col("category")).cast("int"), F.lit(0)).alias("value"))


def reference_scaled(averages: DataFrame, features: list[str], floor: float = 1e-9) -> DataFrame:
    stats = averages.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in features])
    j = averages.crossJoin(F.broadcast(stats))
    scale = {c: F.when(F.col(f"s_{c}") <= floor, F.lit(1.0)).otherwise(F.col(f"s_{c}")) for c in features}
    return j.select("borrower_id", *[((F.col(c) - F.col(f"m_{c}")) / scale[c]).alias(f"z_{c}") for c in features])


def hash_order(*parts: Column) -> Column:
    return F.xxhash64(*parts)


def ranked_within(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """0-based rank and group size within keys, ordered by ``order`` then borrower_id."""
    x = df.withColumn("_h", order)
    rc = running_counts(x, keys, "_h", None, tiebreak=("borrower_id",))
    sizes = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_n"))
    return rc.join(sizes, keys).withColumn("position", F.col("before")).drop("before", "through", "_h")


def stratified_kfold(labelled: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    r = ranked_within(labelled.select("borrower_id", "label"), ["label"],
                      hash_order(F.col("borrower_id"), F.lit(seed)))
    return r.select("borrower_id", "label", (F.col("position") % k).cast("int").alias("fold"))


def split_train_val_test(labelled: DataFrame, seed: int = 42, train: float = 0.70, val: float = 0.15) -> DataFrame:
    r = ranked_within(labelled.select("borrower_id", "label"), ["label"],
                      hash_order(F.col("borrower_id"), F.lit(seed)))
    n_train = F.floor(F.col("group_n") * train + 0.5)
    n_val = F.floor(F.col("group_n") * val + 0.5)
    split = (F.when(F.col("position") < n_train, "train")
             .when(F.col("position") < n_train + n_val, "validation").otherwise("test"))
    return r.select("borrower_id", "label", split.alias("split"))


def early_stop_slice(folds: DataFrame, k: int = 5, share: float = 0.15, seed: int = 42) -> DataFrame:
    ks = folds.sparkSession.range(k).select(F.col("id").cast("int").alias("k"))
    train = folds.crossJoin(F.broadcast(ks)).where(F.col("fold") != F.col("k"))
    r = ranked_within(train.select("k", "borrower_id", "label"), ["k", "label"],
                      hash_order(F.col("borrower_id"), F.col("k"), F.lit(seed)))
    role = F.when(F.col("position") < F.floor(F.col("group_n") * share + 0.5), "early_stop").otherwise("fit")
    return r.select("k", "borrower_id", "label", role.alias("role"))


def class_weights(folds: DataFrame, k: int = 5, strengths=(0.5, 1.5)) -> DataFrame:
    ks = folds.sparkSession.range(k).select(F.col("id").cast("int").alias("k"))
    train = folds.crossJoin(F.broadcast(ks)).where(F.col("fold") != F.col("k"))
    c = train.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_pos"),
                               F.count_if(F.col("label") != 1).alias("n_neg"))
    ratio = F.try_divide(F.col("n_neg"), F.col("n_pos"))
    out = c.select("k", "n", "n_pos", "n_neg",
                   F.try_divide(F.col("n"), 2 * F.col("n_pos")).alias("weight_pos"),
                   F.try_divide(F.col("n"), 2 * F.col("n_neg")).alias("weight_neg"),
                   (F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1))).alias("scale_pos_weight"),
                   *[(1 + s * (ratio - 1)).alias(f"pos_weight_s{str(s).replace('.', '')}") for s in strengths])
    return out


def explanation_sample(population: DataFrame, n_neg: int = 200, seed: int = 42) -> DataFrame:
    """Every positive plus the n_neg negatives first in seeded hash order."""
    people = population.select("borrower_id", "label").distinct()
    neg = people.where(F.col("label") == 0).withColumn("_h", hash_order(F.col("borrower_id"), F.lit(seed)))
    ranked = running_counts(neg, [], "_h", None, tiebreak=("borrower_id",))
    chosen = ranked.where(F.col("before") < n_neg).select("borrower_id", "label")
    return people.where(F.col("label") == 1).unionByName(chosen)


def flatten_sequences(seq: DataFrame, features: list[str] = SEQUENCE_FEATURES, n: int = SEQUENCE_LENGTH) -> DataFrame:
    """One wide row per borrower with '{feature}_t{step}' columns (conditional aggregation)."""
    aggs = [F.max(F.when(F.col("step") == s, F.col(f))).alias(f"{f}_t{s}") for s in range(n) for f in features]
    return seq.groupBy("borrower_id").agg(*aggs)


def training_matrix(static: DataFrame, seq: DataFrame, labels: DataFrame) -> DataFrame:
    flat = flatten_sequences(seq)
    return (labels.select("borrower_id", F.col("defaulted").alias("label"))
            .join(static.select("borrower_id", *STATIC_FEATURES), "borrower_id", "inner")
            .join(flat, "borrower_id", "inner"))
