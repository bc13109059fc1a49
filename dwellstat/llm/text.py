"""Small helpers that several corpus operators share: bytes of a text, row keys, held-out rows, scratch tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.session import checkpoint_root, scratch_path


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def row_key(id_column: Column, text: Column) -> Column:
    """A key that repeated rows share and different rows with one id do not."""
    return F.xxhash64(id_column, text)


def in_fold(id_column: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id written as text falls into one of ``folds`` folds."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % folds == fold


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to the shared scratch folder, so that later steps do not depend on lost executors."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """A checkpoint in the shared folder; Spark removes it when nothing refers to it any more."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
