"""Evaluation jobs over stored out-of-fold predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowscope.operators import evaluation as E
from borrowscope.sources.tables import read_table


def _preds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fold_predictions")


def threshold_metrics(spark, base_dir, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 per model and configuration at a threshold."""
    return E.threshold_metrics(_preds(spark, base_dir), threshold)


def confusion_matrix(spark, base_dir, threshold: float = 0.5) -> DataFrame:
    """All four confusion cells per model and configuration."""
    return E.confusion_matrix(_preds(spark, base_dir), threshold)


def pr_curve(spark, base_dir) -> DataFrame:
    """Precision-recall points at every distinct score."""
    return E.pr_curve(_preds(spark, base_dir))


def roc_curve(spark, base_dir) -> DataFrame:
    """ROC points at every distinct score."""
    return E.roc_curve(_preds(spark, base_dir))


def average_precision(spark, base_dir) -> DataFrame:
    """Step-wise average precision per model and configuration."""
    return E.average_precision(_preds(spark, base_dir))


def roc_auc(spark, base_dir) -> DataFrame:
    """ROC AUC with ties counted half."""
    return E.roc_auc(_preds(spark, base_dir))


def best_f1_threshold(spark, base_dir) -> DataFrame:
    """Threshold with the largest F1, lowest threshold on ties."""
    return E.best_f1_threshold(_preds(spark, base_dir))


def youden_threshold(spark, base_dir) -> DataFrame:
    """Threshold with the largest true minus false positive rate."""
    return E.youden_threshold(_preds(spark, base_dir))


def precision_at_recall(spark, base_dir, target_recall: float = 0.5) -> DataFrame:
    """Precision and number flagged at the first cut reaching the target recall."""
    return E.precision_at_recall(_preds(spark, base_dir), target_recall)


def lift_over_random(spark, base_dir) -> DataFrame:
    """Average precision over base rate, ranked."""
    return E.lift_over_random(_preds(spark, base_dir))


def classification_report(spark, base_dir, threshold: float = 0.5) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support."""
    return E.classification_report(_preds(spark, base_dir), threshold)


def pooled_oof_metrics(spark, base_dir, documents_path: str | None = None) -> DataFrame:
    """Pooled metric row per model and configuration; also stores metrics documents."""
    from borrowscope.session import scratch_path
    from borrowscope.sources.documents import write_metrics_documents
    preds = _preds(spark, base_dir)
    pooled = E.pooled_oof_metrics(preds)
    write_metrics_documents(pooled, E.fold_summary(preds), documents_path or scratch_path(spark, "metrics-documents"))
    return pooled


def model_comparison(spark, base_dir) -> DataFrame:
    """All models and configurations ranked by pooled F1, then lift."""
    return E.model_comparison(E.pooled_oof_metrics(_preds(spark, base_dir)))


def fold_summary(spark, base_dir) -> DataFrame:
    """Per-fold size, positives, ROC AUC and average precision."""
    return E.fold_summary(_preds(spark, base_dir))


def fold_calibration(spark, base_dir) -> DataFrame:
    """Reliability curve of every fold: mean score against the observed default rate in ten bins."""
    return E.fold_calibration(_preds(spark, base_dir))


def val_to_test_threshold(spark, base_dir, val_fold: int = 3, test_fold: int = 4) -> DataFrame:
    """Best-F1 threshold from the validation fold applied to the test fold."""
    return E.val_to_test_threshold(_preds(spark, base_dir), val_fold, test_fold)


def best_true_positive(spark, base_dir, threshold: float = 0.5) -> DataFrame:
    """Highest-scored true positive per model and configuration."""
    return E.best_true_positive(_preds(spark, base_dir), threshold)


def extreme_risk_borrowers(spark, base_dir) -> DataFrame:
    """Ten highest-scored positives and ten lowest-scored negatives."""
    return E.extreme_risk_borrowers(_preds(spark, base_dir))


def risk_bands(spark, base_dir) -> DataFrame:
    """Risk band of every scored row with band counts."""
    return E.risk_bands(_preds(spark, base_dir))


def metrics_documents(spark, base_dir, documents_path: str | None = None) -> DataFrame:
    """Write one metrics document per model and configuration and read them all back."""
    from borrowscope.session import scratch_path
    from borrowscope.sources.documents import read_metrics_documents, write_metrics_documents
    preds = _preds(spark, base_dir)
    path = documents_path or scratch_path(spark, "metrics-documents")
    write_metrics_documents(E.pooled_oof_metrics(preds), E.fold_summary(preds), path)
    return read_metrics_documents(spark, path)


# Reference SQL (DuckDB). Brute-force forms: every point counts rows directly.
_S = "s AS (SELECT * FROM fold_predictions WHERE probability IS NOT NULL)"

_COUNTS = """c AS (SELECT model, config, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE probability >= {t} AND label = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE probability >= {t} AND label = 0) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE probability < {t} AND label = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE probability < {t} AND label = 1) AS BIGINT) AS fn
  FROM s GROUP BY model, config)"""

THRESHOLD_METRICS_SQL = "WITH " + _S + ", " + _COUNTS.format(t=0.5) + """,
r AS (SELECT *, (tp + tn) / n AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, config, n, tp, fp, tn, fn, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

CONFUSION_MATRIX_SQL = "WITH " + _S + """,
g AS (SELECT DISTINCT model, config FROM s),
cells AS (SELECT * FROM g, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, predicted))
SELECT cells.model, cells.config, cells.label, cells.predicted,
  CAST(count(s.model) AS BIGINT) AS count
FROM cells LEFT JOIN s ON s.model = cells.model AND s.config = cells.config AND s.label = cells.label
  AND CAST(s.probability >= 0.5 AS INT) = cells.predicted
GROUP BY ALL
"""

_POINTS = """lv AS (SELECT DISTINCT model, config, probability AS threshold FROM s),
tot AS (SELECT model, config, CAST(sum(label) AS BIGINT) AS pos, CAST(count(*) - sum(label) AS BIGINT) AS neg,
        CAST(count(*) AS BIGINT) AS n FROM s GROUP BY ALL),
pts AS (SELECT lv.model, lv.config, lv.threshold,
  CAST(count(*) FILTER (WHERE s.label = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE s.label = 0) AS BIGINT) AS fp
  FROM lv JOIN s ON s.model = lv.model AND s.config = lv.config AND s.probability >= lv.threshold
  GROUP BY ALL),
pr AS (SELECT pts.*, tot.pos, tot.neg, tot.n, tp / (tp + fp) AS precision,
  CASE WHEN pos > 0 THEN tp / pos END AS recall FROM pts JOIN tot USING (model, config))"""

PR_CURVE_SQL = "WITH " + _S + ", " + _POINTS + """
SELECT model, config, threshold, tp, fp, precision, recall FROM pr
"""

ROC_CURVE_SQL = "WITH " + _S + ", " + _POINTS + """
SELECT model, config, threshold, CASE WHEN neg > 0 THEN fp / neg END AS fpr,
  CASE WHEN pos > 0 THEN tp / pos END AS tpr FROM pr
"""

AVERAGE_PRECISION_SQL = "WITH " + _S + ", " + _POINTS + """,
steps AS (SELECT *, recall - coalesce(lag(recall) OVER (PARTITION BY model, config ORDER BY threshold DESC), 0) AS dr FROM pr)
SELECT model, config, any_value(n) AS n, any_value(pos) AS pos,
  CASE WHEN any_value(pos) > 0 THEN sum(dr * precision) END AS average_precision
FROM steps GROUP BY model, config
"""

ROC_AUC_SQL = "WITH " + _S + """,
p AS (SELECT * FROM s WHERE label = 1), q AS (SELECT * FROM s WHERE label = 0),
g AS (SELECT DISTINCT model, config FROM s),
pairs AS (SELECT p.model, p.config, sum(CASE WHEN p.probability > q.probability THEN 1.0
                                            WHEN p.probability = q.probability THEN 0.5 ELSE 0 END) AS w,
          count(*) AS np FROM p JOIN q USING (model, config) GROUP BY ALL)
SELECT g.model, g.config, coalesce(w / np, 0.0) AS roc_auc FROM g LEFT JOIN pairs USING (model, config)
"""

BEST_F1_THRESHOLD_SQL = "WITH " + _S + ", " + _POINTS + """,
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM pr),
r AS (SELECT *, row_number() OVER (PARTITION BY model, config ORDER BY f1 DESC NULLS LAST, threshold) AS k FROM f)
SELECT model, config, threshold, precision, recall, f1 FROM r WHERE k = 1
"""

YOUDEN_THRESHOLD_SQL = "WITH " + _S + ", " + _POINTS + """,
f AS (SELECT model, config, threshold, tp / pos AS tpr, fp / neg AS fpr, tp / pos - fp / neg AS j
      FROM pr WHERE pos > 0 AND neg > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY model, config ORDER BY j DESC, threshold) AS k FROM f)
SELECT model, config, threshold, tpr, fpr, j FROM r WHERE k = 1
"""

PRECISION_AT_RECALL_SQL = "WITH " + _S + """,
o AS (SELECT *, row_number() OVER w AS i, sum(label) OVER w AS tp_i,
      sum(label) OVER (PARTITION BY model, config) AS pos
      FROM s WINDOW w AS (PARTITION BY model, config ORDER BY probability DESC, borrower_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
hit AS (SELECT model, config, min(i) AS i FROM o WHERE tp_i / pos >= 0.5 GROUP BY ALL),
lastrow AS (SELECT model, config, max(i) AS i FROM o GROUP BY ALL),
cut AS (SELECT l.model, l.config, coalesce(h.i, l.i) AS i FROM lastrow l LEFT JOIN hit h USING (model, config))
SELECT o.model, o.config, 0.5 AS target_recall, CAST(o.i AS BIGINT) AS n_flagged,
  o.tp_i / o.i AS precision, o.tp_i / o.pos AS recall
FROM o JOIN cut USING (model, config, i) WHERE o.pos > 0
"""

LIFT_OVER_RANDOM_SQL = "WITH ap AS (" + AVERAGE_PRECISION_SQL + """),
l AS (SELECT model, config, pos / n AS base_rate, average_precision,
      CASE WHEN pos > 0 THEN average_precision / (pos / n) END AS lift FROM ap)
SELECT *, CAST(row_number() OVER (ORDER BY lift DESC NULLS LAST, model, config) AS INT) AS rank FROM l
"""

CLASSIFICATION_REPORT_SQL = "WITH " + _S + ", " + _COUNTS.format(t=0.5) + """,
m AS (SELECT *, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
        tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
        CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT model, config, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model, config, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model, config, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT model, config, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, config, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f0 * s0 + f1 * s1) / n, n FROM f
"""

FOLD_SUMMARY_SQL = ("WITH " + _S.replace("fold_predictions WHERE", "fold_predictions WHERE") + """,
p AS (SELECT * FROM s WHERE label = 1), q AS (SELECT * FROM s WHERE label = 0),
g AS (SELECT model, config, fold, CAST(count(*) AS BIGINT) AS n, CAST(sum(label) AS BIGINT) AS positives FROM s GROUP BY ALL),
pairs AS (SELECT p.model, p.config, p.fold, sum(CASE WHEN p.probability > q.probability THEN 1.0
                                            WHEN p.probability = q.probability THEN 0.5 ELSE 0 END) / count(*) AS auc
          FROM p JOIN q USING (model, config, fold) GROUP BY ALL),
lv AS (SELECT DISTINCT model, config, fold, probability AS threshold FROM s),
pts AS (SELECT lv.model, lv.config, lv.fold, lv.threshold,
  count(*) FILTER (WHERE s.label = 1) AS tp, count(*) AS k
  FROM lv JOIN s ON s.model = lv.model AND s.config = lv.config AND s.fold = lv.fold AND s.probability >= lv.threshold
  GROUP BY ALL),
steps AS (SELECT pts.*, g.positives, tp / k AS precision,
  tp / g.positives - coalesce(lag(tp) OVER (PARTITION BY pts.model, pts.config, pts.fold ORDER BY threshold DESC), 0) / g.positives AS dr
  FROM pts JOIN g USING (model, config, fold)),
ap AS (SELECT model, config, fold, sum(dr * precision) AS ap FROM steps WHERE positives > 0 GROUP BY ALL)
SELECT g.model, g.config, g.fold, g.n, g.positives, coalesce(pairs.auc, 0.0) AS roc_auc, ap.ap AS average_precision
FROM g LEFT JOIN pairs USING (model, config, fold) LEFT JOIN ap USING (model, config, fold)
""")

BEST_TRUE_POSITIVE_SQL = "WITH " + _S + """,
r AS (SELECT *, row_number() OVER (PARTITION BY model, config ORDER BY probability DESC, borrower_id) AS k
      FROM s WHERE label = 1 AND probability >= 0.5)
SELECT model, config, borrower_id, probability, fold FROM r WHERE k = 1
"""

EXTREME_RISK_BORROWERS_SQL = "WITH " + _S + """,
h AS (SELECT model, config, 'highest_positive' AS group_name,
      CAST(row_number() OVER (PARTITION BY model, config ORDER BY probability DESC, borrower_id) AS INT) AS rank,
      borrower_id, probability FROM s WHERE label = 1),
l AS (SELECT model, config, 'lowest_negative' AS group_name,
      CAST(row_number() OVER (PARTITION BY model, config ORDER BY probability, borrower_id) AS INT) AS rank,
      borrower_id, probability FROM s WHERE label = 0)
SELECT * FROM h WHERE rank <= 10 UNION ALL SELECT * FROM l WHERE rank <= 10
"""

RISK_BANDS_SQL = """
WITH b AS (SELECT model, config, borrower_id, probability,
  CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.60 THEN 'high'
       WHEN probability < 0.35 THEN 'low' ELSE 'moderate' END AS band FROM fold_predictions)
SELECT *, CAST(count(*) OVER (PARTITION BY model, config, band) AS BIGINT) AS band_count FROM b
"""

VAL_TO_TEST_THRESHOLD_SQL = """
WITH s AS (SELECT * FROM fold_predictions WHERE probability IS NOT NULL),
v AS (SELECT * FROM s WHERE fold = 3),
lv AS (SELECT DISTINCT model, config, probability AS threshold FROM v),
tot AS (SELECT model, config, sum(label) AS pos FROM v GROUP BY ALL),
pts AS (SELECT lv.model, lv.config, lv.threshold, count(*) FILTER (WHERE v.label = 1) AS tp, count(*) AS k
        FROM lv JOIN v ON v.model = lv.model AND v.config = lv.config AND v.probability >= lv.threshold GROUP BY ALL),
f AS (SELECT pts.*, tp / k AS p, CASE WHEN pos > 0 THEN tp / pos END AS r FROM pts JOIN tot USING (model, config)),
best AS (SELECT model, config, threshold FROM (
  SELECT *, row_number() OVER (PARTITION BY model, config ORDER BY 2 * p * r / (p + r + 1e-9) DESC NULLS LAST, threshold) AS q FROM f)
  WHERE q = 1),
t AS (SELECT s.*, best.threshold FROM s JOIN best USING (model, config) WHERE fold = 4),
c AS (SELECT model, config, threshold, CAST(count(*) AS BIGINT) AS n,
  count(*) FILTER (WHERE probability >= threshold AND label = 1) AS tp,
  count(*) FILTER (WHERE probability >= threshold AND label = 0) AS fp,
  count(*) FILTER (WHERE probability < threshold AND label = 0) AS tn,
  count(*) FILTER (WHERE probability < threshold AND label = 1) AS fn FROM t GROUP BY ALL),
r AS (SELECT *, (tp + tn) / n AS accuracy, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, config, threshold, n AS n_test, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
"""

FOLD_CALIBRATION_SQL = """
SELECT model, config, fold, CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda c: c <= probability)) AS INT) AS bin,
  CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives, avg(probability) AS mean_score,
  count(*) FILTER (WHERE label = 1) / count(*) AS default_rate
FROM fold_predictions WHERE probability IS NOT NULL GROUP BY ALL
"""
