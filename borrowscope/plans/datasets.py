"""Dataset-construction jobs: sequences, static vectors, scaling, encodings, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowscope.operators import datasets as D
from borrowscope.operators import transactions as T
from borrowscope.plans.features import MONTHLY_SELECT, PREPARED_SQL
from borrowscope.session import materialise
from borrowscope.sources.tables import read_table

BORROWER_NUMERIC = ["age", "household_size", "monthly_income", "loan_amount", "loan_term_months",
                    "interest_rate", "loan_cycle"]
BORROWER_CATEGORICAL = ["occupation", "gender", "education", "marital_status", "sacco_member", "risk_profile"]


def _monthly_and_labels(spark, base_dir):
    prepared = T.prepare_transactions(read_table(spark, base_dir, "mobile_tx"))
    return T.monthly_financials(prepared), T.default_labels(prepared), prepared


def _labelled(spark, base_dir) -> DataFrame:
    _, labels, _ = _monthly_and_labels(spark, base_dir)
    return labels.select("borrower_id", F.col("defaulted").alias("label"))


def _folds(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "fold_predictions").select("borrower_id", "label", "fold").distinct()


def static_features(spark, base_dir) -> DataFrame:
    prepared = T.prepare_transactions(read_table(spark, base_dir, "mobile_tx"), extra_columns=("network", "channel"))
    return T.static_borrower_features(prepared, T.monthly_financials(prepared), read_table(spark, base_dir, "borrowers"))


def temporal_sequences(spark, base_dir) -> DataFrame:
    """12-month calendar sequences with observed mask and label."""
    monthly, labels, _ = _monthly_and_labels(spark, base_dir)
    return D.temporal_sequences(monthly, labels)


def recent_sequences(spark, base_dir) -> DataFrame:
    """Last 12 observed months, left-padded."""
    monthly, _, _ = _monthly_and_labels(spark, base_dir)
    return D.recent_sequences(monthly)


def zscore_fit(spark, base_dir) -> DataFrame:
    """Standardisation statistics of numeric profile columns."""
    return D.zscore_fit(read_table(spark, base_dir, "borrowers"), BORROWER_NUMERIC)


def one_hot_encode(spark, base_dir) -> DataFrame:
    """Long-form one-hot encoding of categorical profile columns."""
    return D.one_hot_long(read_table(spark, base_dir, "borrowers"), "borrower_id", BORROWER_CATEGORICAL)


def reference_scaled_vector(spark, base_dir) -> DataFrame:
    """Static averages scaled by population reference statistics."""
    monthly, _, _ = _monthly_and_labels(spark, base_dir)
    averages = monthly.groupBy("borrower_id").agg(F.avg("monthly_inflow").alias("average_inflow"),
                                                 F.avg("monthly_outflow").alias("average_outflow"),
                                                 F.avg("average_balance").alias("average_balance"))
    return D.reference_scaled(averages, ["average_inflow", "average_outflow", "average_balance"])


def split_train_val_test(spark, base_dir, seed: int = 42) -> DataFrame:
    """Stratified 70/15/15 split of labelled borrowers."""
    return D.split_train_val_test(_labelled(spark, base_dir), seed)


def stratified_kfold(spark, base_dir, k: int = 5, seed: int = 42) -> DataFrame:
    """Stratified k-fold assignment of labelled borrowers."""
    return D.stratified_kfold(_labelled(spark, base_dir), k, seed)


def early_stop_slice(spark, base_dir) -> DataFrame:
    """Stratified 15% early-stopping slice inside each training fold."""
    return D.early_stop_slice(_folds(spark, base_dir))


def class_weights(spark, base_dir) -> DataFrame:
    """Balanced and strength-adjusted class weights per training fold."""
    return D.class_weights(_folds(spark, base_dir))


def explanation_sample(spark, base_dir, n_neg: int = 200, seed: int = 42) -> DataFrame:
    """All positives plus a seeded sample of negatives."""
    return D.explanation_sample(read_table(spark, base_dir, "fold_predictions"), n_neg, seed)


def training_matrix(spark, base_dir) -> DataFrame:
    """Static vector and flattened 12-step sequence per labelled borrower."""
    rows = T.prepare_transactions(read_table(spark, base_dir, "mobile_tx"), extra_columns=("network", "channel"))
    prepared = materialise(spark, rows.drop("transaction_type"), "prepared-rows")
    monthly = materialise(spark, T.monthly_financials(prepared), "borrower-months")
    labels = T.default_labels(prepared)
    static = T.static_borrower_features(prepared, monthly, read_table(spark, base_dir, "borrowers"))
    return D.training_matrix(static, D.temporal_sequences(monthly, labels), labels)


def feature_manifest(spark, base_dir, output_path: str | None = None) -> DataFrame:
    """Write the training matrix and, beside it, the ordered feature manifest; read the manifest back."""
    from borrowscope.sources.store import write_manifest
    matrix = training_matrix(spark, base_dir)
    return write_manifest(spark, matrix, D.SEQUENCE_FEATURES, D.STATIC_FEATURES, output_path)


# Reference SQL (DuckDB).
_MONTHLY_CTE = PREPARED_SQL + ", m AS (" + MONTHLY_SELECT + """),
lab AS (SELECT borrower_id, CAST(rate > 0.5 AS INT) AS label FROM (
  SELECT borrower_id, avg(default_label) AS rate, row_number() OVER (PARTITION BY borrower_id ORDER BY month_start DESC) AS r
  FROM prepared GROUP BY borrower_id, month_start) WHERE r = 1)"""

TEMPORAL_SEQUENCES_SQL = _MONTHLY_CTE + """,
last AS (SELECT borrower_id, max(month) AS last FROM m GROUP BY ALL),
spine AS (SELECT borrower_id, CAST(st AS INT) AS step, CAST(last - to_months(CAST(11 - st AS INT)) AS DATE) AS month
          FROM last, unnest(range(0, 12)) t(st))
SELECT spine.borrower_id, spine.step, spine.month, CAST(m.borrower_id IS NOT NULL AS INT) AS observed,
  coalesce(monthly_inflow, 0) AS monthly_inflow, coalesce(monthly_outflow, 0) AS monthly_outflow,
  coalesce(net_cashflow, 0) AS net_cashflow, coalesce(average_balance, 0) AS average_balance,
  CAST(coalesce(transaction_count, 0) AS BIGINT) AS transaction_count, lab.label
FROM spine LEFT JOIN m USING (borrower_id, month) LEFT JOIN lab USING (borrower_id)
"""

RECENT_SEQUENCES_SQL = _MONTHLY_CTE + """,
r AS (SELECT *, CAST(12 - row_number() OVER (PARTITION BY borrower_id ORDER BY month DESC) AS INT) AS step FROM m),
spine AS (SELECT DISTINCT borrower_id, CAST(st AS INT) AS step FROM m, unnest(range(0, 12)) t(st))
SELECT spine.borrower_id, spine.step, r.month, CAST(r.month IS NOT NULL AS INT) AS observed,
  coalesce(monthly_inflow, 0) AS monthly_inflow, coalesce(monthly_outflow, 0) AS monthly_outflow,
  coalesce(net_cashflow, 0) AS net_cashflow, coalesce(average_balance, 0) AS average_balance,
  CAST(coalesce(transaction_count, 0) AS BIGINT) AS transaction_count
FROM spine LEFT JOIN r USING (borrower_id, step)
"""

ZSCORE_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_pop({c}) AS std, "
    f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM borrowers" for c in BORROWER_NUMERIC)

ONE_HOT_ENCODE_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT borrower_id, '{c}' AS column_name, {c} AS v FROM borrowers" for c in BORROWER_CATEGORICAL) + """),
cats AS (SELECT DISTINCT column_name, v AS category FROM l WHERE v IS NOT NULL)
SELECT borrower_id, l.column_name, category, l.column_name || '_' || category AS feature,
  CAST(coalesce(v = category, false) AS INT) AS value FROM l JOIN cats USING (column_name)
"""

REFERENCE_SCALED_VECTOR_SQL = _MONTHLY_CTE + """,
a AS (SELECT borrower_id, avg(monthly_inflow) AS i, avg(monthly_outflow) AS o, avg(average_balance) AS b FROM m GROUP BY ALL),
s AS (SELECT avg(i) AS mi, stddev_pop(i) AS si, avg(o) AS mo, stddev_pop(o) AS so, avg(b) AS mb, stddev_pop(b) AS sb FROM a)
SELECT borrower_id, (i - mi) / CASE WHEN si <= 1e-9 THEN 1 ELSE si END AS z_average_inflow,
  (o - mo) / CASE WHEN so <= 1e-9 THEN 1 ELSE so END AS z_average_outflow,
  (b - mb) / CASE WHEN sb <= 1e-9 THEN 1 ELSE sb END AS z_average_balance FROM a, s
"""

CLASS_WEIGHTS_SQL = """
WITH f AS (SELECT DISTINCT borrower_id, label, fold FROM fold_predictions),
t AS (SELECT CAST(k AS INT) AS k, f.* FROM range(5) r(k), f WHERE fold <> k),
c AS (SELECT k, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_pos,
      CAST(count(*) FILTER (WHERE label <> 1) AS BIGINT) AS n_neg FROM t GROUP BY k)
SELECT k, n, n_pos, n_neg, CASE WHEN n_pos > 0 THEN n / (2 * n_pos) END AS weight_pos,
  CASE WHEN n_neg > 0 THEN n / (2 * n_neg) END AS weight_neg, n_neg / greatest(n_pos, 1) AS scale_pos_weight,
  CASE WHEN n_pos > 0 THEN 1 + 0.5 * (n_neg / n_pos - 1) END AS pos_weight_s05,
  CASE WHEN n_pos > 0 THEN 1 + 1.5 * (n_neg / n_pos - 1) END AS pos_weight_s15 FROM c
"""
