"""Exploratory profile of a transaction log: sizes, missing values, distributions,
outliers, group counts and the borrower-level profile.

Column statistics are fused: the columns are unpivoted to (column_name, value)
and aggregated per column name in one grouped pass, with partial aggregation
before the shuffle. Quantiles, modes and top values come from distinct-value
counts, which are spread over many tasks (see ``functions.prefix``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowscope.functions.money import whole_days
from borrowscope.functions.prefix import exact_quantiles, running_counts, unpivot, value_levels

MONEY_COLUMNS = ["amount", "balance_before", "balance_after", "financial_health"]
CATEGORICAL_COLUMNS = ["transaction_type", "network", "channel", "merchant_category"]

_NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def dataset_summary(tx: DataFrame) -> DataFrame:
    return tx.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(tx.columns)).cast("int").alias("n_columns"),
                  F.count_distinct("borrower_id").alias("n_borrowers"),
                  F.count_distinct("transaction_id").alias("n_transactions"),
                  F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def column_info(tx: DataFrame) -> DataFrame:
    rows = [(i + 1, f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp"))
            for i, f in enumerate(tx.schema.fields)]
    return tx.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def missing_values(tx: DataFrame) -> DataFrame:
    """NULL (and NaN) cells per column in one pass, ranked by count."""
    def missing(f):
        c = F.col(f.name)
        cond = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        return F.count_if(cond).alias(f.name)
    counts = tx.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f) for f in tx.schema.fields])
    long = counts.unpivot(["_rows"], tx.columns, "column_name", "missing")
    # One row per column of the table: a global ordering of a fixed, tiny set.
    rank = F.row_number().over(Window.orderBy(F.col("missing").desc(), F.col("column_name")))
    return long.select(rank.alias("rank"), "column_name", "missing",
                       (100.0 * F.col("missing") / F.col("_rows")).alias("percent"))


def _top_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent non-NULL value per column (ties: smallest) with its count."""
    long = unpivot(df, [], columns, cast="string")
    levels = value_levels(long, ["column_name"], "value")
    return levels.groupBy("column_name").agg(
        F.min_by(F.struct(F.col("value").alias("top"), F.col("w").alias("freq")),
                 F.struct(-F.col("w"), F.col("value"))).alias("t")).select("column_name", "t.top", "t.freq")


def numeric_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    long = unpivot(df, [], columns)
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.var_samp("value").alias("variance"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.stddev_pop("value").alias("std_pop"))


def column_quantiles(df: DataFrame, columns: list[str], probs: dict[str, float]) -> DataFrame:
    return exact_quantiles(unpivot(df, [], columns), ["column_name"], "value", probs).drop("n")


def describe_columns(tx: DataFrame) -> DataFrame:
    fields = tx.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, _NUMERIC_TYPES)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    stamps = [f.name for f in fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    moments = numeric_moments(tx, numeric)
    quants = column_quantiles(tx, numeric, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    num = moments.join(quants, "column_name", "left").select(
        "column_name", "count", F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"), "mean", "std", "min", "p25", "p50", "p75", "max",
        F.lit(None).cast("timestamp").alias("min_ts"), F.lit(None).cast("timestamp").alias("max_ts"))
    counts = tx.agg(*[F.count(c).alias(c) for c in text],
                    *[F.count_distinct(c).alias(f"u_{c}") for c in text])
    txt_counts = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("count"), F.col(f"u_{c}").alias("unique"))
        for c in text])).alias("s")).select("s.*")
    txt = txt_counts.join(_top_values(tx, text), "column_name", "left").select(
        "column_name", "count", "unique", "top", "freq",
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        F.lit(None).cast("timestamp").alias("min_ts"), F.lit(None).cast("timestamp").alias("max_ts"))
    ts_agg = tx.agg(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("count"),
                               F.min(F.col(c).cast("timestamp")).alias("min_ts"),
                               F.max(F.col(c).cast("timestamp")).alias("max_ts")).alias(c) for c in stamps])
    ts = ts_agg.select(F.explode(F.array(*[F.col(c) for c in stamps])).alias("s")).select(
        "s.column_name", "s.count", F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        "s.min_ts", "s.max_ts")
    return num.unionByName(txt).unionByName(ts)


def numeric_summary(tx: DataFrame, columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    moments = numeric_moments(tx, columns)
    quants = column_quantiles(tx, columns, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    modes = (value_levels(unpivot(tx, [], columns), ["column_name"], "value").groupBy("column_name")
             .agg(F.min_by("value", F.struct(-F.col("w"), F.col("value"))).alias("mode")))
    return (moments.join(quants, "column_name").join(modes, "column_name", "left")
            .select("column_name", "mean", "median", "mode", "variance", "std", "min", "max",
                    (F.col("q3") - F.col("q1")).alias("iqr")))


def shape_statistics(tx: DataFrame, columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    """Population skewness and excess kurtosis from central moments.

    The mean is found first and broadcast, then central moments are summed:
    numerically safer than raw power sums for money-sized values.
    """
    long = unpivot(tx, [], columns).where(F.col("value").isNotNull())
    means = long.groupBy("column_name").agg(F.avg("value").alias("m"))
    d = long.join(F.broadcast(means), "column_name").withColumn("d", F.col("value") - F.col("m"))
    mom = d.groupBy("column_name").agg(F.avg(F.pow("d", 2)).alias("m2"), F.avg(F.pow("d", 3)).alias("m3"),
                                       F.avg(F.pow("d", 4)).alias("m4"))
    ok = F.col("m2") > 0
    return mom.select("column_name",
                      F.when(ok, F.col("m3") / F.pow("m2", 1.5)).alias("skewness"),
                      F.when(ok, F.col("m4") / F.pow("m2", 2) - 3).alias("kurtosis"))


def iqr_outlier_counts(tx: DataFrame, columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    long = unpivot(tx, [], columns).where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["column_name"], "value", {"q1": 0.25, "q3": 0.75})
    q = q.withColumn("lower", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("upper", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    counts = long.join(F.broadcast(q.select("column_name", "lower", "upper")), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers"))
    return q.join(counts, "column_name").select("column_name", "q1", "q3", "lower", "upper", "outliers",
                                                (100.0 * F.col("outliers") / F.col("n")).alias("percent"))


def zscore_outlier_counts(tx: DataFrame, columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    long = unpivot(tx, [], columns).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                                            F.count(F.lit(1)).alias("n"))
    z = F.abs(F.col("value") - F.col("mean")) / F.col("std")
    counts = long.join(F.broadcast(stats), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("std") > 0) & (F.when(F.col("std") > 0, z) > 3)).alias("outliers"))
    return stats.join(counts, "column_name").select("column_name", "mean", "std", "outliers",
                                                    (100.0 * F.col("outliers") / F.col("n")).alias("percent"))


def value_counts(tx: DataFrame, borrowers: DataFrame) -> DataFrame:
    tx_cols = tx.select(*CATEGORICAL_COLUMNS, F.col("default_label").cast("string").alias("default_label"))
    long = unpivot(tx_cols, [], CATEGORICAL_COLUMNS + ["default_label"], cast="string")
    occ = borrowers.select(F.lit("occupation").alias("column_name"), F.col("occupation").alias("value"))
    both = long.unionByName(occ).where(F.col("value").isNotNull())
    counts = both.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_t"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", (100.0 * F.col("count") / F.col("_t")).alias("percent"))


def calendar_month_volume(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("timestamp").isNotNull()).groupBy(F.month("timestamp").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("mean_amount")))


def borrower_profile(tx: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per-borrower exploratory profile over all stored rows, joined to profile fields."""
    agg = tx.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("n_tx"), F.avg("amount").alias("amount_mean"),
        F.median("amount").alias("amount_median"), F.stddev_samp("amount").alias("amount_std"),
        F.sum("amount").alias("amount_sum"), F.avg("balance_after").alias("balance_mean"),
        F.avg("financial_health").alias("health_mean"), F.max("default_label").alias("label_max"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "Received", F.col("amount"))), F.lit(0.0)).alias("received"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "Sent", F.col("amount"))), F.lit(0.0)).alias("sent"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    agg = (agg.withColumn("net_cashflow", F.col("received") - F.col("sent"))
           .withColumn("active_days", whole_days(F.col("_first"), F.col("_last")) + 1)
           .withColumn("velocity", F.try_divide(F.col("n_tx"), F.col("active_days"))))
    prof = borrowers.select("borrower_id", "occupation", "region", "district", "age", "monthly_income", "loan_amount")
    return agg.join(prof, "borrower_id", "left").select(
        "borrower_id", "n_tx", "amount_mean", "amount_median", "amount_std", "amount_sum", "balance_mean",
        "health_mean", "label_max", "received", "sent", "net_cashflow", "active_days", "velocity",
        "occupation", "region", "district", "age", "monthly_income", "loan_amount")


def class_balance(tx: DataFrame) -> DataFrame:
    labels = tx.groupBy("borrower_id").agg(F.max("default_label").alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("borrowers"))
    total = labels.agg(F.count(F.lit(1)).alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "label", "borrowers", (100.0 * F.col("borrowers") / F.col("_t")).alias("percent"))


def label_audit(prepared_ts: DataFrame, latest_labels: DataFrame) -> DataFrame:
    """How the row-level flag behaves within borrowers under several labelling rules."""
    per = prepared_ts.groupBy("borrower_id").agg(
        F.count_distinct("default_label").alias("k"), F.max("default_label").alias("mx"),
        F.min("default_label").alias("mn"),
        F.max_by("default_label", F.struct("timestamp", "transaction_id")).alias("last"))
    per = per.join(latest_labels.select("borrower_id", "defaulted"), "borrower_id", "left")
    n = F.count(F.lit(1))
    return per.agg(n.alias("n_borrowers"), F.count_if(F.col("k") == 1).alias("n_constant"),
                   F.count_if(F.col("k") != 1).alias("n_mixed"),
                   (F.count_if(F.col("mx") == 1) / n).alias("any_positive_rate"),
                   (F.count_if(F.col("mn") == 1) / n).alias("all_positive_rate"),
                   (F.count_if(F.col("last") == 1) / n).alias("last_row_positive_rate"),
                   (F.count_if(F.col("defaulted") == 1) / n).alias("latest_month_rate"))


CONTINGENCY_FEATURES = ["occupation", "gender", "education", "marital_status", "network", "channel"]


def contingency_table(tx: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Rows by (feature, category, default_label), counted after a map-side
    pre-aggregation by borrower so the profile join touches one row per
    (borrower, network, channel, label) rather than one per transaction."""
    per_borrower = tx.groupBy("borrower_id", "network", "channel", "default_label").agg(
        F.count(F.lit(1)).alias("c"))
    prof = borrowers.select("borrower_id", "occupation", "gender", "education", "marital_status")
    joined = per_borrower.join(prof, "borrower_id", "left")
    long = unpivot(joined, ["default_label", "c"], CONTINGENCY_FEATURES, name="feature", value="category", cast="string")
    return (long.where(F.col("category").isNotNull()).groupBy("feature", "category", F.col("default_label").alias("label"))
            .agg(F.sum("c").alias("count")))


def histogram_bins(tx: DataFrame, columns: list[str] = ("amount", "balance_after"), bins: int = 40) -> DataFrame:
    long = unpivot(tx, [], list(columns)).where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = long.join(F.broadcast(rng), "column_name").groupBy("column_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = rng.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("bin_high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_plot_stats(tx: DataFrame, columns: list[str] = ("amount", "balance_after", "financial_health")) -> DataFrame:
    long = unpivot(tx, [], list(columns)).where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = long.join(F.broadcast(q), "column_name")
    lo_fence, hi_fence = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("upper_whisker"))
    j2 = long.join(F.broadcast(w), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker"))).alias("n_outliers"))
    return q.join(w, "column_name").join(j2, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


def approx_monthly_borrowers(tx: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts per month; capped at the exact row count."""
    rows = tx.where(F.col("timestamp").isNotNull()).withColumn("month", F.trunc(F.to_date("timestamp"), "month"))
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("transactions"),
                                   F.approx_count_distinct("borrower_id", rsd).alias("b"),
                                   F.approx_count_distinct("transaction_id", rsd).alias("t"))
    return agg.select("month", "transactions", F.least("b", "transactions").alias("active_borrowers"),
                      F.least("t", "transactions").alias("distinct_transactions"))


def approx_amount_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketches of amount per (network, channel); one pass, bounded memory."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    agg = prepared.groupBy("network", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", probs, accuracy).alias("q"))
    return agg.select("network", "channel", "n", *[F.col("q")[i].alias(n) for i, n in
                                                   enumerate(["q01", "q25", "q50", "q75", "q99"])])
