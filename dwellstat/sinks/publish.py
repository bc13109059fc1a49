"""Publishing tables as complete, immutable versions.

A published table is a folder of versions::

    <root>/<table>/version-0000000003-<token>/part-....parquet, _SUCCESS

A new version is written beside the old ones; Spark's job commit writes
``_SUCCESS`` last, and readers take the newest version that has it. A write that
fails part way leaves no marker, so readers keep seeing the previous version
whole, and sibling tables are never touched. Old versions are kept.

Published rows carry ``_row_pos``, their 1-based display position, so order
survives storage and CSV exports can be written in order.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellstat.operators.ordering import with_row_positions
from dwellstat.sources.history import CSV_OPTIONS, conform, empty_table

_VERSION = re.compile(r"^version-(\d{10})-[0-9a-f]+$")
SUCCESS_MARKER = "_SUCCESS"



def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of the committed versions of a table, oldest first."""
    fs, base = hadoop_path(spark, table_dir(root, name))
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        child = status.getPath().getName()
        m = _VERSION.match(child)
        if status.isDirectory() and m:
            full = f"{table_dir(root, name)}/{child}"
            marker_fs, marker = hadoop_path(spark, f"{full}/{SUCCESS_MARKER}")
            if marker_fs.exists(marker):
                found.append((int(m.group(1)), child, full))
    return [full for _, _, full in sorted(found)]


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    versions = committed_versions(spark, root, name)
    return versions[-1] if versions else None


def _next_version_path(spark: SparkSession, root: str, name: str) -> str:
    fs, base = hadoop_path(spark, table_dir(root, name))
    highest = 0
    if fs.exists(base):
        for status in fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if m:
                highest = max(highest, int(m.group(1)))
    return f"{table_dir(root, name)}/version-{highest + 1:010d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Published:
    table: str
    path: str | None
    written: bool


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                   with_position: bool = False, ordered: bool = True) -> DataFrame:
    """The newest committed version, in display order unless ``ordered`` is off.

    Empty (with ``schema``) before the first publish. Jobs that only need the
    rows, or their positions as a column, pass ``ordered=False`` and skip the
    global sort.
    """
    path = latest_version(spark, root, name)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no published version of {name} under {root}")
        df = empty_table(spark, schema)
        return df.withColumn("_row_pos", F.lit(None).cast("long")) if with_position else df
    df = spark.read.parquet(path)
    has_pos = "_row_pos" in df.columns
    fields = list(schema.fields) if schema is not None else [f for f in df.schema.fields if f.name != "_row_pos"]
    out = conform(df, T.StructType(fields + [T.StructField("_row_pos", T.LongType())]))
    if has_pos and ordered:
        out = out.orderBy("_row_pos")
    return out if with_position else out.drop("_row_pos")


def fingerprint(df: DataFrame, columns: Sequence[str]) -> tuple[int, object]:
    """Row count and an order-free multiset hash of the rows, in one aggregation."""
    # The hash skips NULL, so a flag tells in which column it stands.
    h = F.xxhash64(*[part for c in columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return row["n"], row["h"]


def publish_table(spark: SparkSession, df: DataFrame, root: str, name: str, order: Sequence[Column] | None = None,
                  skip_unchanged: bool = False) -> Published:
    """Write ``df`` as the next version of ``root/name`` (with display positions when ordered).

    With ``skip_unchanged`` an identical multiset of rows is not written again,
    so repeated refreshes leave the table as it is.
    """
    visible = [c for c in df.columns if not c.startswith("_")]
    if skip_unchanged:
        current = latest_version(spark, root, name)
        if current is not None:
            old = spark.read.parquet(current).select(*[F.col(f"`{c}`") for c in visible])
            if fingerprint(old, visible) == fingerprint(df.select(*[F.col(f"`{c}`") for c in visible]), visible):
                return Published(name, current, False)
    out = with_row_positions(df, order) if order else df
    out = out.select(*[F.col(f"`{c}`") for c in visible], *(["_row_pos"] if order else []))
    path = _next_version_path(spark, root, name)
    out.write.mode("errorifexists").parquet(path)
    return Published(name, path, True)


def export_csv(spark: SparkSession, root: str, name: str, path: str, position_column: str = "row_pos",
               headings: dict[str, str] | None = None) -> str:
    """Write the newest version of a table as CSV with a header, rows in display order.

    Rows are range-partitioned by position, so part files follow one another in
    order and no single task has to hold the table. ``headings`` renames
    columns for display (for example :data:`dwellstat.schemas.DISPLAY_NAMES`).
    Text is kept as given, blanks included; NULL is written as :data:`dwellstat.sources.history.CSV_NULL`.
    """
    source = latest_version(spark, root, name)
    if source is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    df = spark.read.parquet(source)
    visible = [c for c in df.columns if c != "_row_pos"]
    out = df.select(*visible, F.col("_row_pos").alias(position_column)).orderBy(position_column)
    if headings:
        out = out.withColumnsRenamed({k: v for k, v in headings.items() if k in out.columns})
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def export_tables(spark: SparkSession, root: str, target: str, names: Sequence[str], headings: dict[str, str]) -> list[str]:
    """Write the newest version of each published table as one CSV file, ``<target>/<name>.csv``, in display order.

    ``headings`` renames columns; elsewhere a blank stands for ``_``. Tables not
    published yet are left out. One file takes one task, which sorts with what
    memory it has; for tables beyond that, :func:`export_csv` writes part files.
    Returns the files written; a file that exists already is an error.
    """
    written = []
    for name in names:
        source = latest_version(spark, root, name)
        if source is None:
            continue
        file = f"{target.rstrip('/')}/{name}.csv"
        store, path = hadoop_path(spark, file)
        if store.exists(path):
            raise FileExistsError(file)
        df = spark.read.parquet(source)
        position = F.col("_row_pos") if "_row_pos" in df.columns else F.monotonically_increasing_id()
        shown = [F.col(f"`{c}`").alias(headings.get(c, c.replace("_", " "))) for c in df.columns if c != "_row_pos"]
        parts = f"{target.rstrip('/')}/_{name}-{uuid.uuid4().hex}"
        df.withColumn("_row_pos", position).repartition(1).sortWithinPartitions("_row_pos").select(*shown).write.options(**CSV_OPTIONS).csv(parts)
        folder = hadoop_path(spark, parts)[1]
        part = next(status.getPath() for status in store.listStatus(folder) if status.getPath().getName().startswith("part-"))
        if not store.rename(part, path):
            raise OSError(f"could not write {file}")
        store.delete(folder, True)
        written.append(file)
    return written


def row_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs, with ``copies``: those added, or less than 0 for those removed."""
    columns = [F.col(f"`{c}`") for c in later.columns]
    both = earlier.select(*columns, F.lit(-1).alias("_copies")).union(later.select(*columns, F.lit(1)))
    return both.groupBy(*columns).agg(F.sum("_copies").alias("copies")).where("copies != 0")
