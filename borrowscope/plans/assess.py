"""Batch assessment of loan requests: validate, build features, score with a
fold ensemble, adjust for affordability, decide and append to the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowscope.operators import assess as A
from borrowscope.operators import clean as C
from borrowscope.operators import datasets as D
from borrowscope.operators import models as M
from borrowscope.operators import transactions as T
from borrowscope.plans import datasets as Pd
from borrowscope.session import materialise, scratch_path
from borrowscope.sources.tables import read_table


def fit_ensemble(spark, base_dir):
    """Fold models of the class-balanced logistic regression, trained on the log."""
    matrix = materialise(spark, Pd.training_matrix(spark, base_dir), "training-matrix")
    folds = materialise(spark, D.stratified_kfold(matrix.select("borrower_id", "label")), "folds")
    _, fitted = M.out_of_fold(matrix, folds, M.ALL_COLUMNS, M.Learner("logreg"))
    return fitted


def assess_requests(spark, base_dir, requests: DataFrame, fitted, log_path: str | None = None,
                    threshold: float = 0.5) -> DataFrame:
    """Decisions for a set of loan requests; decided ones are appended to the assessment log."""
    parsed = C.parse_uploads(read_table(spark, base_dir, "uploaded_tx"))
    checks = C.upload_eligibility(requests, parsed)
    uploads = requests.where(F.col("upload_id").isNotNull()).join(
        checks.select("request_id", "eligible", "reject_reason"), "request_id", "left")
    eligible = checks.where("eligible")
    up_rows = T.prepare_transactions(A.upload_transactions(parsed, eligible), dedupe=False)
    up_monthly = T.monthly_financials(up_rows)
    from_log = requests.where(F.col("upload_id").isNull())
    log = read_table(spark, base_dir, "mobile_tx").join(from_log.select("borrower_id").distinct(), "borrower_id", "left_semi")
    log_monthly = T.monthly_financials(T.prepare_transactions(log))
    log_keyed = log_monthly.join(from_log.select("borrower_id", "request_id"), "borrower_id") \
        .withColumn("borrower_id", F.col("request_id").cast("string")).drop("request_id")
    monthly = materialise(spark, up_monthly.unionByName(log_keyed), "request-months")
    keyed = (uploads.select("request_id", "borrower_id", "loan_amount", "eligible", "reject_reason",
                            F.lit("upload").alias("source"))
             .unionByName(from_log.select("request_id", "borrower_id", "loan_amount", F.lit(True).alias("eligible"),
                                          F.lit(None).cast("string").alias("reject_reason"), F.lit("log").alias("source")))
             .withColumn("key", F.col("request_id").cast("string")))
    feats = materialise(spark, A.request_features(monthly, keyed, D.recent_sequences, D.flatten_sequences,
                                                  D.STATIC_FEATURES), "request-features")
    scores = A.ensemble_probability(feats, fitted, M.ALL_COLUMNS, M.score)
    inflow = monthly.groupBy("borrower_id").agg(F.avg("monthly_inflow").alias("inflow"))
    decisions = A.decide(keyed, scores, inflow, threshold)
    decisions = decisions.withColumn("eligible", F.col("eligible") & F.col("model_probability").isNotNull()) \
        .withColumn("reject_reason", F.when(F.col("eligible"), F.lit(None))
                    .otherwise(F.coalesce(F.col("reject_reason"), F.lit("no_history"))))
    decisions = decisions.withColumn("decision", F.when(F.col("eligible"), F.col("decision")))
    decisions = materialise(spark, decisions, "decisions")
    if log_path is not None:
        A.log_rows(decisions).write.mode("append").parquet(log_path)
    return decisions


def assess_batch(spark, base_dir, log_path: str | None = None) -> DataFrame:
    """Assess every loan request in one job and append the decisions to the assessment log."""
    fitted = fit_ensemble(spark, base_dir)
    requests = read_table(spark, base_dir, "loan_requests")
    return assess_requests(spark, base_dir, requests, fitted, log_path or scratch_path(spark, "assessment-log"))
