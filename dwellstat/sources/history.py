"""Reading published indicator tables with their declared types."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_NULL = "\\N"
#: How exports are written and read back without changing a text.
CSV_OPTIONS = {"header": True, "nullValue": CSV_NULL, "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def conform_columns(df: DataFrame, schema: T.StructType) -> list:
    """Columns cast to the declared types and order; absent ones as typed NULLs."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return cols


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to the declared column types and order; absent columns become NULL.

    Casting before a union keeps text codes text: a union of a string column
    with a numeric one would otherwise widen silently.
    """
    return df.select(*conform_columns(df, schema))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def scan_history(spark: SparkSession, path: str | None, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A published table with declared types, or an empty one when it does not exist yet.

    Parquet is read as stored and cast; CSV exports are read as text (never
    inferred, so leading zeros stay) and cast.
    """
    if not path:
        return empty_table(spark, schema)
    try:
        if fmt == "csv":
            text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
            df = spark.read.schema(text_schema).options(**CSV_OPTIONS).csv(path)
        else:
            df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_table(spark, schema)
        raise
    return conform(df, schema)
