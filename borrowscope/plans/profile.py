"""Exploratory profile jobs over the raw transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowscope.operators import profile as Pr
from borrowscope.operators import transactions as T
from borrowscope.sources.tables import read_table


def _tx(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "mobile_tx")


def dataset_summary(spark, base_dir) -> DataFrame:
    """Rows, columns, borrowers, transactions and time span of the log."""
    return Pr.dataset_summary(_tx(spark, base_dir))


def column_info(spark, base_dir) -> DataFrame:
    """Columns of the log with their SQL types."""
    return Pr.column_info(_tx(spark, base_dir))


def missing_values(spark, base_dir) -> DataFrame:
    """Missing cells per column, ranked."""
    return Pr.missing_values(_tx(spark, base_dir))


def describe_columns(spark, base_dir) -> DataFrame:
    """Counts, distinct values, top value and quantiles of every column."""
    return Pr.describe_columns(_tx(spark, base_dir))


def numeric_summary(spark, base_dir) -> DataFrame:
    """Mean, median, mode, spread and IQR of money and health columns."""
    return Pr.numeric_summary(_tx(spark, base_dir))


def shape_statistics(spark, base_dir) -> DataFrame:
    """Population skewness and excess kurtosis."""
    return Pr.shape_statistics(_tx(spark, base_dir))


def iqr_outlier_counts(spark, base_dir) -> DataFrame:
    """Values outside the 1.5-IQR fences per column."""
    return Pr.iqr_outlier_counts(_tx(spark, base_dir))


def zscore_outlier_counts(spark, base_dir) -> DataFrame:
    """Values more than three population deviations from the mean."""
    return Pr.zscore_outlier_counts(_tx(spark, base_dir))


def value_counts(spark, base_dir) -> DataFrame:
    """Frequencies of the main categorical values."""
    return Pr.value_counts(_tx(spark, base_dir), read_table(spark, base_dir, "borrowers"))


def calendar_month_volume(spark, base_dir) -> DataFrame:
    """Count and value by month number pooled over years."""
    return Pr.calendar_month_volume(_tx(spark, base_dir))


def borrower_profile(spark, base_dir) -> DataFrame:
    """Exploratory per-borrower profile."""
    return Pr.borrower_profile(_tx(spark, base_dir), read_table(spark, base_dir, "borrowers"))


def class_balance(spark, base_dir) -> DataFrame:
    """Borrower-level class balance of the max default flag."""
    return Pr.class_balance(_tx(spark, base_dir))


def label_audit(spark, base_dir) -> DataFrame:
    """Behaviour of the row flag within borrowers under several labelling rules."""
    tx = _tx(spark, base_dir)
    rows = T.first_deliveries(tx, ["transaction_id", "borrower_id", "timestamp", "default_label"]).where(F.col("timestamp").isNotNull())
    labels = T.default_labels(T.prepare_transactions(tx))
    return Pr.label_audit(rows, labels)


def contingency_table(spark, base_dir) -> DataFrame:
    """Transactions by categorical value and default flag."""
    return Pr.contingency_table(_tx(spark, base_dir), read_table(spark, base_dir, "borrowers"))


def histogram_bins(spark, base_dir) -> DataFrame:
    """Forty equal-width bins of amount and balance_after."""
    return Pr.histogram_bins(_tx(spark, base_dir))


def box_plot_stats(spark, base_dir) -> DataFrame:
    """Quartiles, clipped whiskers and outliers."""
    return Pr.box_plot_stats(_tx(spark, base_dir))


def approx_monthly_borrowers(spark, base_dir) -> DataFrame:
    """Sketch-based distinct borrowers and transactions per month."""
    return Pr.approx_monthly_borrowers(_tx(spark, base_dir))


def approx_amount_quantiles(spark, base_dir) -> DataFrame:
    """Sketch-based amount quantiles per network and channel."""
    tx = _tx(spark, base_dir)
    rows = T.first_deliveries(tx, ["transaction_id", "network", "channel", "amount"]).where(F.col("amount").isNotNull())
    return Pr.approx_amount_quantiles(rows)


# Reference SQL (DuckDB).
_MONEY = ["amount", "balance_before", "balance_after", "financial_health"]


def _long(cols, table="mobile_tx"):
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {table}" for c in cols)


DATASET_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, 18 AS n_columns, CAST(count(DISTINCT borrower_id) AS BIGINT) AS n_borrowers,
  CAST(count(DISTINCT transaction_id) AS BIGINT) AS n_transactions, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM mobile_tx
"""

MISSING_VALUES_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _MONEY else ''}) AS BIGINT) AS missing, count(*) AS n FROM mobile_tx"
    for c in ["transaction_id", "borrower_id", "timestamp", "year", "month", "day", "day_of_week", "hour",
              "transaction_type", "amount", "balance_before", "balance_after", "network", "channel",
              "merchant_category", "financial_health", "default_label", "ingested_at"]) + """)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INT) AS rank, column_name, missing,
  100.0 * missing / n AS percent FROM m
"""

NUMERIC_SUMMARY_SQL = "WITH l AS (" + _long(_MONEY) + """),
modes AS (SELECT column_name, value AS mode FROM (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS r
          FROM l WHERE value IS NOT NULL GROUP BY column_name, value) WHERE r = 1)
SELECT l.column_name, avg(value) AS mean, median(value) AS median, any_value(modes.mode) AS mode,
  var_samp(value) AS variance, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
  quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM l JOIN modes USING (column_name) GROUP BY l.column_name
"""

SHAPE_STATISTICS_SQL = "WITH l AS (" + _long(_MONEY) + """),
m AS (SELECT column_name, avg(value) AS mu FROM l GROUP BY ALL),
c AS (SELECT column_name, avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3, avg(power(value - mu, 4)) AS m4
      FROM l JOIN m USING (column_name) WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS kurtosis FROM c
"""

IQR_OUTLIER_COUNTS_SQL = "WITH l AS (" + _long(_MONEY) + """),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(value) AS n FROM l GROUP BY ALL),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT b.column_name, q1, q3, lower, upper,
  CAST(count(*) FILTER (WHERE value < lower OR value > upper) AS BIGINT) AS outliers,
  100.0 * count(*) FILTER (WHERE value < lower OR value > upper) / any_value(n) AS percent
FROM b JOIN l USING (column_name) GROUP BY b.column_name, q1, q3, lower, upper
"""

ZSCORE_OUTLIER_COUNTS_SQL = "WITH l AS (" + _long(_MONEY) + """),
s AS (SELECT column_name, avg(value) AS mean, stddev_pop(value) AS std, count(value) AS n FROM l GROUP BY ALL)
SELECT s.column_name, mean, std,
  CAST(count(*) FILTER (WHERE std > 0 AND abs(value - mean) / std > 3) AS BIGINT) AS outliers,
  100.0 * count(*) FILTER (WHERE std > 0 AND abs(value - mean) / std > 3) / any_value(n) AS percent
FROM s JOIN l USING (column_name) GROUP BY s.column_name, mean, std
"""

VALUE_COUNTS_SQL = """
WITH l AS (
  SELECT 'transaction_type' AS column_name, transaction_type AS value FROM mobile_tx
  UNION ALL SELECT 'network', network FROM mobile_tx
  UNION ALL SELECT 'channel', channel FROM mobile_tx
  UNION ALL SELECT 'merchant_category', merchant_category FROM mobile_tx
  UNION ALL SELECT 'default_label', CAST(default_label AS VARCHAR) FROM mobile_tx
  UNION ALL SELECT 'occupation', occupation FROM borrowers),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count, 100.0 * count / sum(count) OVER (PARTITION BY column_name) AS percent FROM c
"""

CALENDAR_MONTH_VOLUME_SQL = """
SELECT CAST(month(timestamp) AS INT) AS month_number, CAST(count(*) AS BIGINT) AS n_transactions,
  sum(amount) AS total_amount, avg(amount) AS mean_amount
FROM mobile_tx WHERE timestamp IS NOT NULL GROUP BY 1
"""

BORROWER_PROFILE_SQL = """
WITH a AS (
  SELECT borrower_id, CAST(count(*) AS BIGINT) AS n_tx, avg(amount) AS amount_mean, median(amount) AS amount_median,
    stddev_samp(amount) AS amount_std, sum(amount) AS amount_sum, avg(balance_after) AS balance_mean,
    avg(financial_health) AS health_mean, max(default_label) AS label_max,
    coalesce(sum(CASE WHEN transaction_type = 'Received' THEN amount END), 0) AS received,
    coalesce(sum(CASE WHEN transaction_type = 'Sent' THEN amount END), 0) AS sent,
    CAST(floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 86400000000.0) AS BIGINT) + 1 AS active_days
  FROM mobile_tx GROUP BY borrower_id)
SELECT a.borrower_id, n_tx, amount_mean, amount_median, amount_std, amount_sum, balance_mean, health_mean, label_max,
  received, sent, received - sent AS net_cashflow, active_days, n_tx / active_days AS velocity,
  b.occupation, b.region, b.district, b.age, b.monthly_income, b.loan_amount
FROM a LEFT JOIN borrowers b ON a.borrower_id = b.borrower_id
"""

CLASS_BALANCE_SQL = """
WITH l AS (SELECT borrower_id, max(default_label) AS label FROM mobile_tx GROUP BY ALL)
SELECT label, CAST(count(*) AS BIGINT) AS borrowers, 100.0 * count(*) / (SELECT count(*) FROM l) AS percent FROM l GROUP BY label
"""

LABEL_AUDIT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn
                          FROM mobile_tx WHERE timestamp IS NOT NULL) WHERE rn = 1),
per AS (SELECT borrower_id, count(DISTINCT default_label) AS k, max(default_label) AS mx, min(default_label) AS mn,
        arg_max(default_label, (timestamp, transaction_id)) AS last FROM d GROUP BY ALL),
lab AS (SELECT borrower_id, CAST(rate > 0.5 AS INT) AS defaulted FROM (
  SELECT borrower_id, avg(default_label) AS rate, row_number() OVER (PARTITION BY borrower_id ORDER BY date_trunc('month', timestamp) DESC) AS r
  FROM d WHERE amount IS NOT NULL GROUP BY borrower_id, date_trunc('month', timestamp)) WHERE r = 1)
SELECT CAST(count(*) AS BIGINT) AS n_borrowers, CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS n_constant,
  CAST(count(*) FILTER (WHERE k <> 1) AS BIGINT) AS n_mixed,
  count(*) FILTER (WHERE mx = 1) / count(*) AS any_positive_rate,
  count(*) FILTER (WHERE mn = 1) / count(*) AS all_positive_rate,
  count(*) FILTER (WHERE last = 1) / count(*) AS last_row_positive_rate,
  count(*) FILTER (WHERE defaulted = 1) / count(*) AS latest_month_rate
FROM per LEFT JOIN lab USING (borrower_id)
"""

CONTINGENCY_TABLE_SQL = """
WITH j AS (SELECT t.default_label, t.network, t.channel, b.occupation, b.gender, b.education, b.marital_status
           FROM mobile_tx t LEFT JOIN borrowers b ON t.borrower_id = b.borrower_id),
l AS (SELECT 'occupation' AS feature, occupation AS category, default_label FROM j
  UNION ALL SELECT 'gender', gender, default_label FROM j UNION ALL SELECT 'education', education, default_label FROM j
  UNION ALL SELECT 'marital_status', marital_status, default_label FROM j
  UNION ALL SELECT 'network', network, default_label FROM j UNION ALL SELECT 'channel', channel, default_label FROM j)
SELECT feature, category, default_label AS label, CAST(count(*) AS BIGINT) AS count FROM l WHERE category IS NOT NULL GROUP BY ALL
"""

HISTOGRAM_BINS_SQL = "WITH l AS (" + _long(["amount", "balance_after"]) + """),
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY ALL),
b AS (SELECT l.column_name, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((value - lo) / ((hi - lo) / 40)) AS INT) + 1, 40) END AS bin
      FROM l JOIN r USING (column_name) WHERE value IS NOT NULL),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT column_name, lo, hi, unnest(range(1, 41)) AS bin FROM r)
SELECT g.column_name, CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * (hi - lo) / 40 AS bin_low, lo + g.bin * (hi - lo) / 40 AS bin_high,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM g LEFT JOIN c USING (column_name, bin)
"""

BOX_PLOT_STATS_SQL = "WITH l AS (" + _long(["amount", "balance_after", "financial_health"]) + """),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY ALL),
w AS (SELECT q.column_name, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
      max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q JOIN l USING (column_name) GROUP BY ALL)
SELECT q.column_name, q1, median, q3, q3 - q1 AS iqr, lower_whisker, upper_whisker,
  CAST((SELECT count(*) FROM l WHERE l.column_name = q.column_name AND (value < lower_whisker OR value > upper_whisker)) AS BIGINT) AS n_outliers
FROM q JOIN w USING (column_name)
"""

DESCRIBE_COLUMNS_SQL = """
WITH n AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM mobile_tx"
    for c in ["transaction_id", "year", "month", "day", "hour", "amount", "balance_before", "balance_after",
              "financial_health", "default_label"]) + """),
t AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS uniq, "
    f"(SELECT {c} FROM mobile_tx WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
    f"(SELECT count(*) FROM mobile_tx WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq FROM mobile_tx"
    for c in ["borrower_id", "day_of_week", "transaction_type", "network", "channel", "merchant_category"]) + """),
s AS (SELECT 'timestamp' AS column_name, count(timestamp) AS count, min(timestamp) AS min_ts, max(timestamp) AS max_ts FROM mobile_tx
      UNION ALL SELECT 'ingested_at', count(ingested_at), min(ingested_at), max(ingested_at) FROM mobile_tx)
SELECT column_name, CAST(count AS BIGINT) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq,
  mean, std, min, p25, p50, p75, max, CAST(NULL AS TIMESTAMP) AS min_ts, CAST(NULL AS TIMESTAMP) AS max_ts FROM n
UNION ALL SELECT column_name, count, uniq, top, freq, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM t
UNION ALL SELECT column_name, count, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, min_ts, max_ts FROM s
"""

COLUMN_INFO_SQL = """
SELECT CAST(column_index AS INT) AS position, column_name,
  CASE lower(data_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' ELSE lower(data_type) END AS data_type
FROM duckdb_columns() WHERE table_name = 'mobile_tx'
"""
