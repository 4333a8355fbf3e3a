"""Tables from files of several formats, under their declared names and types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowscope.session import path_exists
from borrowscope.sources.tables import SCHEMAS, require_columns

FORMATS = {".parquet": "parquet", ".csv": "csv", ".csv.gz": "csv"}


def file_format(path: str) -> str:
    """The format that a path's ending names; fails with the path and the formats there are."""
    for ending, name in FORMATS.items():
        if path.rstrip("/").lower().endswith(ending):
            return name
    raise ValueError(f"unsupported format: {path} (supported: {', '.join(FORMATS)})")


def _typed(name: str, kind: T.DataType) -> Column:
    value = F.col(f"`{name}`").try_cast(kind)
    # Whole numbers are also written with decimals, as 34.0.
    return F.coalesce(value, F.col(f"`{name}`").try_cast("double").try_cast(kind)) if isinstance(kind, T.IntegralType) else value


def read_file(spark: SparkSession, path: str, table: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Read a file or folder as the named table, with its declared columns and types.

    CSV files have a header and may hold the columns in any order; values that do not fit their type become NULL, as
    empty ones do. Columns that are absent are NULL unless they are required. Fails naming the path if it is missing or of another
    format, and naming all required columns that are absent.
    """
    kind = file_format(path)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no such path: {path}")
    raw = (spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(path) if kind == "csv" else spark.read.parquet(path))
    require_columns(raw, required, path)
    return raw.select(*((_typed(f.name, f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                        for f in SCHEMAS[table]))
