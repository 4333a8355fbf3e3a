"""Evaluation metrics against brute-force reference SQL."""

import pytest
from pyspark.sql import functions as F

from borrowscope.operators import evaluation as E
from borrowscope.plans import evaluation as P
from tests.compare import assert_frames_match

G = ["model", "config"]
CASES = [
    (P.threshold_metrics, P.THRESHOLD_METRICS_SQL, G),
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL, G + ["label", "predicted"]),
    (P.pr_curve, P.PR_CURVE_SQL, G + ["threshold"]),
    (P.roc_curve, P.ROC_CURVE_SQL, G + ["threshold"]),
    (P.average_precision, P.AVERAGE_PRECISION_SQL, G),
    (P.roc_auc, P.ROC_AUC_SQL, G),
    (P.best_f1_threshold, P.BEST_F1_THRESHOLD_SQL, G),
    (P.youden_threshold, P.YOUDEN_THRESHOLD_SQL, G),
    (P.precision_at_recall, P.PRECISION_AT_RECALL_SQL, G),
    (P.lift_over_random, P.LIFT_OVER_RANDOM_SQL, G),
    (P.classification_report, P.CLASSIFICATION_REPORT_SQL, G + ["row_label"]),
    (P.fold_summary, P.FOLD_SUMMARY_SQL, G + ["fold"]),
    (P.fold_calibration, P.FOLD_CALIBRATION_SQL, G + ["fold", "bin"]),
    (P.best_true_positive, P.BEST_TRUE_POSITIVE_SQL, G),
    (P.extreme_risk_borrowers, P.EXTREME_RISK_BORROWERS_SQL, G + ["group_name", "rank"]),
    (P.risk_bands, P.RISK_BANDS_SQL, G + ["borrower_id"]),
    (P.val_to_test_threshold, P.VAL_TO_TEST_THRESHOLD_SQL, G),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_frames_match(job(spark, sf_dir), duck.sql(sql).df(), key)


def test_perfect_ranking_scores_one(spark):
    rows = [("m", "c", f"b{i}", 0, int(i >= 5), i / 10.0) for i in range(10)]
    df = spark.createDataFrame(rows, "model string, config string, borrower_id string, fold int, label int, probability double")
    s = E.ranking_summary(df).collect()[0]
    assert s["average_precision"] == pytest.approx(1.0)
    assert s["roc_auc"] == pytest.approx(1.0)


def test_single_class_auc_is_zero_and_ap_null(spark):
    rows = [("m", "c", f"b{i}", 0, 0, i / 10.0) for i in range(4)]
    df = spark.createDataFrame(rows, "model string, config string, borrower_id string, fold int, label int, probability double")
    s = E.ranking_summary(df).collect()[0]
    assert s["roc_auc"] == 0.0 and s["average_precision"] is None


def test_auc_invariant_under_monotone_transform(spark, sf_dir):
    preds = P._preds(spark, sf_dir)
    a = {(r.model, r.config): r.roc_auc for r in E.roc_auc(preds).collect()}
    b = {(r.model, r.config): r.roc_auc for r in E.roc_auc(preds.withColumn("probability", F.exp(F.col("probability") * 3))).collect()}
    assert all(a[k] == pytest.approx(b[k]) for k in a)


def test_metrics_documents_round_trip(spark, sf_dir):
    docs = P.metrics_documents(spark, sf_dir)
    pooled = E.pooled_oof_metrics(P._preds(spark, sf_dir))
    assert docs.count() == pooled.count()
    assert set(r.n_folds for r in docs.collect()) == {5}
