"""Borrower-month features of a transaction log.

The preparation step keeps the first delivery of each transaction, drops rows without a
time or amount and signs each amount by its type text. Every feature below is
an aggregation or window over those prepared rows; none of them sends a whole
borrower's history to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borrowscope.functions.money import (EPSILON, eps_ratio, month_start, signed_amount,
                                         whole_days)
from borrowscope.sources.tables import SCHEMAS, require_columns

BASE_COLUMNS = ("transaction_id", "borrower_id", "timestamp", "transaction_type", "amount",
                "balance_after", "default_label")

MONTHLY_COLUMNS = ("monthly_inflow", "monthly_outflow", "net_cashflow", "average_balance",
                   "balance_volatility", "average_transaction", "median_transaction",
                   "transaction_count")

# Calendar months (1..12) of each seasonal period of the farming and school year.
SEASONS = {
    "harvest_season": (6, 7, 11, 12),
    "school_fees_season": (1, 2, 5, 9),
    "christmas_season": (12,),
    "january_recovery": (1,),
    "rainy_season": (3, 4, 5, 9, 10, 11),
    "dry_season": (12, 1, 2, 6, 7, 8),
    "agricultural_income_period": (6, 7, 11, 12),
}

# Columns min-max normalised over all borrower-months before scoring.
NORMALISED_COLUMNS = ("income_regularity", "cashflow_stability", "liquidity_score",
                      "savings_ratio", "transaction_frequency", "sent_received_ratio",
                      "expenditure_ratio", "balance_volatility", "net_cashflow",
                      "average_balance")

# Order of the 35 borrower-month features of the engineered frame.
FEATURE_ORDER = (
    "monthly_inflow", "monthly_outflow", "average_balance", "balance_volatility",
    "average_transaction", "median_transaction", "transaction_count", "net_cashflow",
    "transaction_velocity", "transaction_frequency", "sent_received_ratio", "savings_ratio",
    "expenditure_ratio", "liquidity_score", "income_regularity", "cashflow_stability",
    "days_inactive", "maximum_dormancy", "average_dormancy", "recovery_after_dormancy",
    "harvest_season", "school_fees_season", "christmas_season", "january_recovery",
    "rainy_season", "dry_season", "agricultural_income_period", "financial_stability_score",
    "behaviour_score", "cashflow_consistency", "income_consistency", "balance_growth",
    "activity_score", "credit_behaviour_score", "spending_score",
)


def first_deliveries(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction id: the least by arrival time, then by the other columns in table order, NULL first.

    Redelivered records can differ in any column, so this rule, not the order of the rows, decides which one counts. With
    ``columns``, only these are returned, and those that come later in the table are not read.
    """
    order = [c for c in dict.fromkeys(("ingested_at", *SCHEMAS["mobile_tx"].names)) if c in tx.columns and c != "transaction_id"]
    order += [c for c in tx.columns if c not in order and c != "transaction_id"]
    wanted = [c for c in columns or tx.columns if c != "transaction_id"]
    order = order[:1 + max((order.index(c) for c in wanted), default=0)]
    least = tx.groupBy("transaction_id").agg(F.min(F.struct(*order)).alias("_first"))
    return least.select(*(F.col(c) if c == "transaction_id" else F.col("_first")[c].alias(c) for c in columns or tx.columns))


def prepare_transactions(tx: DataFrame, extra_columns: tuple[str, ...] = (),
                         dedupe: bool = True) -> DataFrame:
    """The first delivery of each transaction that has a time and an amount, signed by type.

    Adds month (DATE), signed_amount, inflow_amount and outflow_amount.
    """
    require_columns(tx, ["borrower_id", "timestamp", "amount"], "transaction log")
    wanted = list(dict.fromkeys(c for c in BASE_COLUMNS + tuple(extra_columns) if c in tx.columns))
    rows = (first_deliveries(tx, wanted) if dedupe else tx.select(*wanted)).where(
        F.col("borrower_id").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("amount").isNotNull())
    ttype = F.col("transaction_type") if "transaction_type" in rows.columns else F.lit(None).cast("string")
    signed = signed_amount(ttype, F.col("amount"))
    return (rows.withColumn("month", month_start(F.col("timestamp")))
            .withColumn("signed_amount", signed)
            .withColumn("inflow_amount", F.greatest(F.col("signed_amount"), F.lit(0.0)))
            .withColumn("outflow_amount", F.greatest(-F.col("signed_amount"), F.lit(0.0))))


def monthly_financials(prepared: DataFrame, extra_aggregates: tuple = (), extra_names: tuple = ()) -> DataFrame:
    """Inflow, outflow, balance and size aggregates per (borrower_id, month).

    A plain grouped aggregate: partial aggregation runs before the shuffle, so a
    borrower holding a large share of the log costs one partial row per input
    partition. The exact median keeps a value-to-count map per group, which is
    bounded by the number of distinct amounts, not by the row count.
    """
    balance = F.col("balance_after") if "balance_after" in prepared.columns else F.lit(None).cast("double")
    return (prepared.groupBy("borrower_id", "month").agg(
        F.sum("inflow_amount").alias("monthly_inflow"),
        F.sum("outflow_amount").alias("monthly_outflow"),
        F.coalesce(F.avg(balance), F.lit(0.0)).alias("average_balance"),
        F.coalesce(F.stddev_samp(balance), F.lit(0.0)).alias("balance_volatility"),
        F.avg("amount").alias("average_transaction"),
        F.median("amount").alias("median_transaction"),
        F.count(F.lit(1)).alias("transaction_count"), *extra_aggregates)
        .withColumn("net_cashflow", F.col("monthly_inflow") - F.col("monthly_outflow"))
        .select("borrower_id", "month", "monthly_inflow", "monthly_outflow", "net_cashflow",
                "average_balance", "balance_volatility", "average_transaction",
                "median_transaction", "transaction_count", *extra_names))


def _regularity(mean: Column, std: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + std / (F.abs(mean) + F.lit(EPSILON)))


def behaviour_ratios(monthly: DataFrame) -> DataFrame:
    """Activity and ratio features per borrower-month, plus borrower regularity.

    The borrower-level mean and sample std come from a window over the
    borrower's month rows; a borrower has at most one row per calendar month,
    so the window partition stays small however active the borrower is.
    """
    by_borrower = Window.partitionBy("borrower_id")
    inflow_std = F.coalesce(F.stddev_samp("monthly_inflow").over(by_borrower), F.lit(0.0))
    net_std = F.coalesce(F.stddev_samp("net_cashflow").over(by_borrower), F.lit(0.0))
    return monthly.select(
        "*",
        (F.col("transaction_count") / F.dayofmonth(F.last_day("month"))).alias("transaction_velocity"),
        F.col("transaction_count").alias("transaction_frequency"),
        eps_ratio(F.col("monthly_outflow"), F.col("monthly_inflow")).alias("sent_received_ratio"),
        eps_ratio(F.greatest(F.col("net_cashflow"), F.lit(0.0)), F.col("monthly_inflow")).alias("savings_ratio"),
        eps_ratio(F.col("monthly_outflow"), F.col("monthly_inflow")).alias("expenditure_ratio"),
        eps_ratio(F.col("average_balance"), F.col("monthly_outflow")).alias("liquidity_score"),
        _regularity(F.avg("monthly_inflow").over(by_borrower), inflow_std).alias("income_regularity"),
        _regularity(F.avg("net_cashflow").over(by_borrower), net_std).alias("cashflow_stability"),
    )


def transaction_gaps(prepared: DataFrame) -> DataFrame:
    """gap_days per prepared row: whole days since the borrower's previous row.

    Rows are ordered by (timestamp, transaction_id). To keep a very active
    borrower from landing in one task, the window runs per (borrower, hour)
    bucket; the first row of a bucket takes its predecessor from a small
    per-bucket summary (last row of the previous bucket), found by a second
    window over bucket summaries only.
    """
    rows = prepared.withColumn("gap_bucket", F.date_trunc("hour", F.col("timestamp")))
    in_bucket = Window.partitionBy("borrower_id", "gap_bucket").orderBy("timestamp", "transaction_id")
    rows = rows.withColumn("prev_ts", F.lag("timestamp").over(in_bucket))
    buckets = (rows.groupBy("borrower_id", "gap_bucket")
               .agg(F.max("timestamp").alias("bucket_last_ts"))
               .withColumn("prev_bucket_ts", F.lag("bucket_last_ts").over(
                   Window.partitionBy("borrower_id").orderBy("gap_bucket")))
               .select("borrower_id", "gap_bucket", "prev_bucket_ts"))
    rows = rows.join(buckets, ["borrower_id", "gap_bucket"], "inner")
    previous = F.coalesce(F.col("prev_ts"), F.col("prev_bucket_ts"))
    return (rows.withColumn("previous_ts", previous)
            .withColumn("gap_days", whole_days(F.col("previous_ts"), F.col("timestamp")))
            .drop("prev_ts", "prev_bucket_ts", "gap_bucket"))


def dormancy_features(prepared: DataFrame, analysis_date=None) -> DataFrame:
    """Per borrower: last transaction, max/mean gap, days inactive, recovery.

    analysis_date defaults to the latest prepared timestamp, a one-row global
    aggregate joined back by broadcast.
    """
    gaps = transaction_gaps(prepared)
    per_borrower = gaps.groupBy("borrower_id").agg(
        F.max("timestamp").alias("last_transaction"),
        F.coalesce(F.max("gap_days").cast("double"), F.lit(0.0)).alias("maximum_dormancy"),
        F.coalesce(F.avg("gap_days"), F.lit(0.0)).alias("average_dormancy"),
        F.coalesce(F.avg(F.when(F.col("gap_days") >= 30, F.col("signed_amount"))), F.lit(0.0))
        .alias("recovery_after_dormancy"))
    if analysis_date is None:
        anchor = prepared.agg(F.max("timestamp").alias("analysis_ts"))
    else:
        anchor = prepared.sparkSession.range(1).select(
            F.to_timestamp(F.lit(str(analysis_date))).alias("analysis_ts"))
    return (per_borrower.crossJoin(F.broadcast(anchor))
            .withColumn("days_inactive", whole_days(F.col("last_transaction"), F.col("analysis_ts")))
            .select("borrower_id", "last_transaction", "maximum_dormancy", "average_dormancy",
                    "days_inactive", "recovery_after_dormancy"))


def season_flags(monthly: DataFrame) -> DataFrame:
    """0/1 seasonal flags from the calendar month number of each month row."""
    m = F.month("month")
    return monthly.select("*", *[m.isin(*months).cast("int").alias(name)
                                 for name, months in SEASONS.items()])


def default_labels(prepared: DataFrame) -> DataFrame:
    """defaulted = 1 when the mean flag of the borrower's latest month is > 0.5."""
    monthly = prepared.groupBy("borrower_id", "month").agg(
        F.avg("default_label").alias("rate"), F.count(F.lit(1)).alias("n"))
    return (monthly.groupBy("borrower_id").agg(
        F.max_by(F.struct("month", "n", "rate"), F.col("month")).alias("latest"))
        .select("borrower_id",
                F.col("latest.month").alias("latest_month"),
                F.col("latest.n").alias("n_latest"),
                F.col("latest.rate").alias("default_rate"),
                (F.col("latest.rate") > 0.5).cast("int").alias("defaulted")))


def _clean_number(c: Column) -> Column:
    """inf and NaN become 0, as the normalisation expects."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")) | c.isNull(), F.lit(0.0)).otherwise(c.cast("double"))


def behaviour_scores(features: DataFrame) -> DataFrame:
    """Composite scores from globally min-max normalised columns, plus balance growth.

    The global minima and maxima form a one-row aggregate broadcast to every
    task; no window spans the whole table. balance_growth compares with the
    borrower's previous observed month.
    """
    cols = list(NORMALISED_COLUMNS) + ["days_inactive"]
    bounds = features.agg(*[F.min(_clean_number(F.col(c))).alias(f"min_{c}") for c in cols],
                          *[F.max(_clean_number(F.col(c))).alias(f"max_{c}") for c in cols])
    joined = features.crossJoin(F.broadcast(bounds))

    def norm(c: str) -> Column:
        span = F.col(f"max_{c}") - F.col(f"min_{c}")
        return (_clean_number(F.col(c)) - F.col(f"min_{c}")) / F.when(span == 0, F.lit(1.0)).otherwise(span)

    n = {c: norm(c) for c in cols}
    stability = (0.30 * n["liquidity_score"] + 0.30 * n["cashflow_stability"]
                 + 0.20 * n["savings_ratio"] + 0.20 * n["net_cashflow"])
    behaviour = (0.40 * n["transaction_frequency"] + 0.35 * n["income_regularity"]
                 + 0.25 * (1 - n["sent_received_ratio"]))
    prev_balance = F.lag("average_balance").over(Window.partitionBy("borrower_id").orderBy("month"))
    growth = F.try_divide(F.col("average_balance"), prev_balance) - 1
    out = joined.select(
        *features.columns,
        stability.alias("financial_stability_score"),
        behaviour.alias("behaviour_score"),
        n["cashflow_stability"].alias("cashflow_consistency"),
        n["income_regularity"].alias("income_consistency"),
        _clean_number(growth).alias("balance_growth"),
        n["transaction_frequency"].alias("activity_score"),
        (0.45 * stability + 0.40 * behaviour + 0.15 * (1 - n["days_inactive"])).alias("credit_behaviour_score"),
        (((1 - n["expenditure_ratio"]) + (1 - n["balance_volatility"])
          + (1 - n["sent_received_ratio"])) / 3).alias("spending_score"))
    return out


def labels_from_monthly(monthly: DataFrame, rate: str = "default_rate") -> DataFrame:
    """defaulted per borrower from per-month default rates (latest month > 0.5)."""
    return (monthly.groupBy("borrower_id").agg(F.max_by(F.col(rate), F.col("month")).alias("_r"))
            .select("borrower_id", (F.col("_r") > 0.5).cast("int").alias("defaulted")))


def engineer_features(tx: DataFrame, analysis_date=None, materialise_with=None) -> DataFrame:
    """The 38-column borrower-month frame: id, month, 35 features and the label.

    Prepared rows feed two aggregations only: the borrower-month aggregate
    (which also carries the monthly default rate for the label) and the
    dormancy gaps. Everything after that works on the borrower-month table,
    far smaller than the log. ``materialise_with`` (a callable writing a
    DataFrame to shared storage and reading it back) keeps the prepared rows, so
    that the log is read and deduplicated once, and the borrower-months before
    the two-pass global normalisation.
    """
    prepared = prepare_transactions(tx).drop("transaction_type")
    if materialise_with is not None:
        prepared = materialise_with(prepared)
    monthly = monthly_financials(prepared, (F.avg("default_label").alias("default_rate"),), ("default_rate",))
    labels = labels_from_monthly(monthly)
    ratios = behaviour_ratios(monthly.drop("default_rate"))
    dormancy = dormancy_features(prepared, analysis_date).drop("last_transaction")
    frame = season_flags(ratios.join(dormancy, "borrower_id", "left")).join(labels, "borrower_id", "left")
    if materialise_with is not None:
        frame = materialise_with(frame)
    scored = behaviour_scores(frame)
    return scored.select("borrower_id", "month", *FEATURE_ORDER, "defaulted")


def static_borrower_features(prepared: DataFrame, monthly: DataFrame, borrowers: DataFrame) -> DataFrame:
    """One static row per borrower with monthly averages and defaulted profile fields."""
    averages = monthly.groupBy("borrower_id").agg(
        F.avg("monthly_inflow").alias("average_inflow"),
        F.avg("monthly_outflow").alias("average_outflow"),
        F.avg("average_balance").alias("average_balance"))
    behaviour = prepared.groupBy("borrower_id").agg(
        F.max("default_label").alias("defaulted"),
        F.mode("network", True).alias("preferred_network"),
        F.mode("channel", True).alias("preferred_channel"))
    profile = borrowers.select("borrower_id", "loan_amount", "occupation", "district", "sacco_member")
    unknown = F.lit("Unknown")
    return (averages.join(behaviour, "borrower_id", "left").join(profile, "borrower_id", "left")
            .select("borrower_id", "average_inflow", "average_outflow", "average_balance",
                    F.col("defaulted").cast("int").alias("defaulted"),
                    F.coalesce(F.col("loan_amount"), F.lit(0.0)).alias("loan_amount"),
                    F.coalesce("occupation", unknown).alias("occupation"),
                    F.coalesce("district", unknown).alias("district"),
                    F.coalesce("sacco_member", unknown).alias("sacco_member"),
                    F.coalesce("preferred_network", unknown).alias("preferred_network"),
                    F.coalesce("preferred_channel", unknown).alias("preferred_channel")))
