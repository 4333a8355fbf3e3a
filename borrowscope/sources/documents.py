"""Metrics documents: one JSON document per model and configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("config", T.StringType()),
    T.StructField("pooled_metrics", T.StructType([
        T.StructField(n, t) for n, t in [
            ("n_total", T.LongType()), ("n_positives", T.LongType()),
            ("selected_threshold", T.DoubleType()), ("accuracy", T.DoubleType()),
            ("precision", T.DoubleType()), ("recall", T.DoubleType()), ("f1", T.DoubleType()),
            ("average_precision", T.DoubleType()), ("roc_auc", T.DoubleType()),
            ("precision_at_recall_05", T.DoubleType()), ("recall_at_recall_05", T.DoubleType()),
            ("n_flagged_at_recall_05", T.LongType())]])),
    T.StructField("fold_summaries", T.ArrayType(T.StructType([
        T.StructField("fold", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("positives", T.LongType()), T.StructField("roc_auc", T.DoubleType()),
        T.StructField("average_precision", T.DoubleType())]))),
])


def write_metrics_documents(pooled: DataFrame, folds: DataFrame, path: str) -> None:
    """One JSON document per (model, config), laid out as model=/config= folders."""
    metrics = [c for c in pooled.columns if c not in ("model", "config")]
    docs = (folds.groupBy("model", "config").agg(F.sort_array(F.collect_list(F.struct(
        "fold", "n", "positives", "roc_auc", "average_precision"))).alias("fold_summaries"))
        .join(pooled.select("model", "config", F.struct(*metrics).alias("pooled_metrics")),
              ["model", "config"], "inner"))
    (docs.select(F.col("model").alias("model_key"), F.col("config").alias("config_key"), "model", "config",
                 "pooled_metrics", "fold_summaries")
     .write.mode("overwrite").partitionBy("model_key", "config_key").json(path))


def read_metrics_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every stored document back; absent documents are simply not there."""
    docs = (spark.read.schema(DOCUMENT_SCHEMA).option("recursiveFileLookup", "true")
            .option("ignoreMissingFiles", "true").json(path))
    return docs.select("model", "config", "pooled_metrics.n_total", "pooled_metrics.selected_threshold",
                       "pooled_metrics.f1", "pooled_metrics.average_precision", "pooled_metrics.roc_auc",
                       F.size("fold_summaries").alias("n_folds"))
