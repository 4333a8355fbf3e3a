"""Incremental borrower-month store: merge newly ingested transactions by key.

The store folder holds numbered versions of the borrower-month table and a
small state table recording the ingest cutoff each version covers. A refresh
reads only rows ingested after the recorded cutoff, recomputes every
(borrower_id, month) they touch from all rows of that key, and writes a new
version with untouched rows carried over. A stopped refresh leaves the last
complete version and its cutoff in place, so rerunning resumes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowscope.operators import transactions as T
from borrowscope.session import path_exists

STATE_SCHEMA = "version int, cutoff timestamp"


def _state(spark: SparkSession, store: str) -> DataFrame | None:
    """The store's versions, or None for a new store; any failed read raises."""
    if not path_exists(spark, f"{store}/_state"):
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(f"{store}/_state")


def latest_version(spark: SparkSession, store: str):
    """(version, cutoff) of the last complete write, or (None, None)."""
    state = _state(spark, store)
    if state is None:
        return None, None
    row = state.orderBy(F.col("version").desc()).limit(1).collect()
    return (row[0].version, row[0].cutoff) if row else (None, None)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    version, _ = latest_version(spark, store)
    return spark.read.parquet(f"{store}/v{version}")


def _commit(spark: SparkSession, store: str, table: DataFrame, version: int, cutoff) -> None:
    table.write.mode("overwrite").parquet(f"{store}/v{version}")
    spark.createDataFrame([(version, cutoff)], STATE_SCHEMA).write.mode("append").parquet(f"{store}/_state")


def refresh(spark: SparkSession, store: str, log: DataFrame, cutoff) -> DataFrame:
    """Bring the store up to rows ingested at or before ``cutoff``."""
    version, done = latest_version(spark, store)
    upto = log.where(F.col("ingested_at") <= F.lit(cutoff))
    if version is None:
        monthly = T.monthly_financials(T.prepare_transactions(upto))
        _commit(spark, store, monthly, 0, cutoff)
        return read_store(spark, store)
    if done is not None and done >= cutoff:
        return read_store(spark, store)
    arrived = T.prepare_transactions(upto.where(F.col("ingested_at") > F.lit(done)), dedupe=False)
    touched = arrived.select("borrower_id", "month").distinct()
    rows = T.prepare_transactions(upto)
    recomputed = T.monthly_financials(rows.join(touched, ["borrower_id", "month"], "left_semi"))
    current = spark.read.parquet(f"{store}/v{version}")
    kept = current.join(touched, ["borrower_id", "month"], "left_anti")
    _commit(spark, store, kept.unionByName(recomputed), version + 1, cutoff)
    return read_store(spark, store)
