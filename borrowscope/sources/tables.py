"""Declared schemas of the input tables and a column-pruned reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "mobile_tx": _schema(
        ("transaction_id", _L), ("borrower_id", _S), ("timestamp", _TS), ("year", _I),
        ("month", _I), ("day", _I), ("day_of_week", _S), ("hour", _I),
        ("transaction_type", _S), ("amount", _D), ("balance_before", _D),
        ("balance_after", _D), ("network", _S), ("channel", _S),
        ("merchant_category", _S), ("financial_health", _D), ("default_label", _I),
        ("ingested_at", _TS)),
    "borrowers": _schema(
        ("borrower_id", _S), ("occupation", _S), ("district", _S), ("region", _S),
        ("gender", _S), ("age", _I), ("education", _S), ("marital_status", _S),
        ("household_size", _I), ("monthly_income", _D), ("loan_amount", _D),
        ("loan_term_months", _I), ("interest_rate", _D), ("loan_cycle", _I),
        ("sacco_member", _S), ("risk_profile", _S), ("registered_at", _TS)),
    "uploaded_tx": _schema(
        ("upload_id", _L), ("line_no", _I), ("borrower_id", _S), ("transaction_date", _S),
        ("transaction_amount", _S), ("transaction_type", _S), ("balance", _S)),
    "loan_requests": _schema(
        ("request_id", _L), ("borrower_id", _S), ("upload_id", _L), ("requested_at", _TS),
        ("loan_amount", _D), ("loan_term_months", _I), ("occupation", _S),
        ("district", _S), ("age", _I), ("monthly_income", _D)),
    "fold_predictions": _schema(
        ("borrower_id", _S), ("model", _S), ("config", _S), ("fold", _I), ("label", _I),
        ("probability", _D)),
    "attributions": _schema(
        ("borrower_id", _S), ("model", _S), ("label", _I), ("stream", _S), ("step", _I),
        ("feature", _S), ("value", _D), ("attribution", _D), ("convergence_delta", _D)),
    "assessments": _schema(
        ("id", _L), ("borrower_id", _S), ("created_at", _S),
        ("default_probability", _D), ("decision", _S)),
    "linear_weights": _schema(
        ("model_version", _S), ("position", _I), ("feature", _S), ("weight", _D),
        ("baseline_mean", _D), ("baseline_std", _D)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Columns a job never selects are pruned from the parquet scan by Catalyst,
    and filters on them are pushed into it.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...], what: str = "input") -> None:
    """Fail with one message naming every required column that is absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
