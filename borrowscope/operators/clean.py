"""Cleaning and validation: exact dedup, value rules, imputation, outlier flags,
upload parsing and eligibility checks."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowscope.functions.prefix import exact_quantiles, unpivot, value_levels

DEFAULT_RULES = {"loan_amount": {"min": 0}, "age": {"min": 18, "max": 100}}

_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_DATE_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_DECIMAL = r"^-?(\d+(\.\d*)?|\.\d+)$"


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULLs equal)."""
    return df.distinct()


def duplicate_row_count(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    totals = df.agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    repeated = (df.groupBy(id_col).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
                .agg(F.count(F.lit(1)).alias("repeated_ids")))
    j = totals.crossJoin(distinct).crossJoin(repeated)
    return j.select("total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                    (100.0 * (F.col("total_rows") - F.col("distinct_rows")) / F.col("total_rows")).alias("duplicate_percent"),
                    "repeated_ids")


def apply_value_rules(df: DataFrame, rules: dict[str, dict[str, float]] = DEFAULT_RULES) -> DataFrame:
    """Keep rows whose ruled columns are non-NULL and inside [min, max]; unknown columns are skipped."""
    cond = F.lit(True)
    for column, bounds in rules.items():
        if column not in df.columns:
            warnings.warn(f"value rule names a missing column and is skipped: {column}")
            continue
        c = F.col(column)
        ok = c.isNotNull()
        if bounds.get("min") is not None:
            ok = ok & (c >= F.lit(bounds["min"]))
        if bounds.get("max") is not None:
            ok = ok & (c <= F.lit(bounds["max"]))
        cond = cond & ok
    return df.where(cond)


def impute(df: DataFrame, numeric: list[str], text: list[str], keep: list[str]) -> DataFrame:
    """Median for numbers (0 if all NULL), most frequent value for text ('Unknown' if all NULL)."""
    medians = (exact_quantiles(unpivot(df, [], numeric), ["column_name"], "value", {"median": 0.5})
               .groupBy().pivot("column_name", numeric).agg(F.first("median")))
    modes = (value_levels(unpivot(df, [], text, cast="string"), ["column_name"], "value")
             .groupBy("column_name").agg(F.min_by("value", F.struct(-F.col("w"), F.col("value"))).alias("mode")))
    mode_row = modes.groupBy().pivot("column_name", text).agg(F.first("mode"))
    fills = (medians.select(*[F.col(c).alias(f"_med_{c}") for c in numeric])
             .crossJoin(mode_row.select(*[F.col(c).alias(f"_mode_{c}") for c in text])))
    j = df.crossJoin(F.broadcast(fills))
    return j.select(*keep,
                    *[F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}"), F.lit(0.0)).alias(c) for c in numeric],
                    *[F.coalesce(F.col(c), F.col(f"_mode_{c}"), F.lit("Unknown")).alias(c) for c in text])


def iqr_fences(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Per column: q1, q3 (exact) and the 1.5-IQR fences; zero spread flags nothing."""
    quartiles = exact_quantiles(unpivot(df, [], numeric), ["column_name"], "value", {"q1": 0.25, "q3": 0.75})
    names = df.sparkSession.createDataFrame([(c,) for c in numeric], "column_name string")
    rows = names.join(quartiles, "column_name", "left")
    iqr = F.col("q3") - F.col("q1")
    return rows.select("column_name", "q1", "q3",
                       F.when(iqr == 0, F.col("q1")).otherwise(F.col("q1") - 1.5 * iqr).alias("lower_bound"),
                       F.when(iqr == 0, F.col("q1")).otherwise(F.col("q3") + 1.5 * iqr).alias("upper_bound"),
                       (iqr != 0).alias("active"))


def outlier_flags(df: DataFrame, numeric: list[str], keep: list[str]) -> DataFrame:
    fences = iqr_fences(df, numeric)
    wide = fences.groupBy().pivot("column_name", numeric).agg(F.first(F.struct("lower_bound", "upper_bound", "active")))
    j = df.crossJoin(F.broadcast(wide.select(*[F.col(c).alias(f"_f_{c}") for c in numeric])))

    def flag(c: str) -> Column:
        v = F.col(c)
        out = (v < F.col(f"_f_{c}.lower_bound")) | (v > F.col(f"_f_{c}.upper_bound"))
        return F.when(F.col(f"_f_{c}.active") & v.isNotNull() & out, 1).otherwise(0).alias(f"{c}_is_outlier")

    return j.select(*keep, *[flag(c) for c in numeric])


def outlier_report(df: DataFrame, numeric: list[str]) -> DataFrame:
    fences = iqr_fences(df, numeric)
    long = unpivot(df, [], numeric).where(F.col("value").isNotNull())
    counts = long.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.count_if(F.col("active") & ((F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound"))))
        .alias("outlier_count"))
    return fences.join(counts, "column_name", "left").select(
        "column_name", "lower_bound", "upper_bound", F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"))


def parse_timestamp_text(text: Column) -> Column:
    """ISO date, 'date time' or 'dateTtime' text to TIMESTAMP; anything else NULL."""
    t = text
    return (F.when(t.rlike(_DATE_ONLY), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
            .when(t.rlike(_DATE_SPACE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(t.rlike(_DATE_T), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss"))))


def parse_decimal_text(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast(T.DoubleType()))


def parse_uploads(lines: DataFrame) -> DataFrame:
    d = parse_timestamp_text(F.col("transaction_date"))
    a = parse_decimal_text(F.col("transaction_amount"))
    return lines.select("upload_id", "line_no", "borrower_id", d.alias("transaction_date"),
                        a.alias("transaction_amount"),
                        F.coalesce(F.col("transaction_type"), F.lit("received")).alias("transaction_type"),
                        F.coalesce(parse_decimal_text(F.col("balance")), F.lit(0.0)).alias("balance"),
                        d.isNotNull().alias("date_ok"), a.isNotNull().alias("amount_ok"))


def upload_eligibility(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """First failed check per loan request with an upload, in order:
    no_rows, too_few_rows, invalid_values, all_zero, short_span."""
    req = requests.where(F.col("upload_id").isNotNull()).select("request_id", "borrower_id", "upload_id")
    per = parsed.groupBy("upload_id", "borrower_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_and(F.col("date_ok") & F.col("amount_ok")).alias("all_ok"),
        F.bool_and(F.col("date_ok")).alias("dates_ok"),
        F.bool_and(F.col("transaction_amount") == 0).alias("all_zero"),
        F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last"))
    j = req.join(per, ["upload_id", "borrower_id"], "left")
    n = F.coalesce(F.col("n_lines"), F.lit(0))
    span = (F.year("_last") * 12 + F.month("_last")) - (F.year("_first") * 12 + F.month("_first"))
    reason = (F.when(n == 0, "no_rows").when(n < 2, "too_few_rows").when(~F.col("all_ok"), "invalid_values")
              .when(F.col("all_zero"), "all_zero").when(span < 11, "short_span"))
    return j.select("request_id", "borrower_id", "upload_id", n.cast("bigint").alias("n_lines"),
                    F.when(F.col("dates_ok"), F.col("_first")).alias("first_date"),
                    F.when(F.col("dates_ok"), F.col("_last")).alias("last_date"),
                    reason.isNull().alias("eligible"), reason.alias("reject_reason"))
