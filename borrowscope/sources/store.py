"""Sinks: the persisted feature table, its manifest and metrics documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowscope.session import scratch_path


def write_feature_table(spark: SparkSession, frame: DataFrame, output_path: str | None = None,
                        partition_by_year: bool = True) -> DataFrame:
    """Write the borrower-month frame as parquet (by year of month) and reread it."""
    path = output_path or scratch_path(spark, "features")
    out = frame.withColumn("year", F.year("month")) if partition_by_year else frame
    writer = out.write.mode("overwrite")
    if partition_by_year:
        writer = writer.partitionBy("year")
    writer.parquet(path)
    back = spark.read.parquet(path)
    return back.select(*frame.columns)


def write_manifest(spark: SparkSession, matrix: DataFrame, temporal: list[str], static: list[str],
                   output_path: str | None = None) -> DataFrame:
    """Write the feature table and, next to it, the ordered (kind, position, name) manifest."""
    path = output_path or scratch_path(spark, "training-matrix")
    matrix.write.mode("overwrite").parquet(f"{path}/features")
    names = set(spark.read.parquet(f"{path}/features").columns)
    rows = [("temporal", i, n) for i, n in enumerate(temporal) if f"{n}_t0" in names]
    rows += [("static", i, n) for i, n in enumerate(static) if n in names]
    manifest = spark.createDataFrame(rows, "kind string, position int, name string")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")
