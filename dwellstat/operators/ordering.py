"""Display order of published tables and 1-based row positions.

Spark keeps no row order, so published order is spelled out as sort keys.
``arrange`` in the dashboard tooling puts missing values last in both
directions; every key here says so explicitly.

Row positions are assigned without funnelling the table through one task:
the table is range-sorted, each row gets ``monotonically_increasing_id`` (which
encodes the partition in its upper bits and the row's rank within it in the
lower bits), the per-partition row counts give each partition's offset, and the
offsets (one row per partition, a bound fixed by the partition count) are
broadcast back. The sorted frame is checkpointed first, so both uses see the
same rows in the same places even when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.session import checkpoint_root

_ROW_BITS = 33


def with_row_positions(df: DataFrame, order: Sequence[Column], name: str = "_row_pos") -> DataFrame:
    """Add a gap-free 1-based position following ``order`` (ties broken by every column)."""
    checkpoint_root(df.sparkSession)
    tie_break = [F.col(f"`{c}`").asc_nulls_last() for c in df.columns]
    ranked = df.orderBy(*order, *tie_break).withColumn("_mid", F.monotonically_increasing_id())
    stable = ranked.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = stable.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = stable.join(F.broadcast(offsets), part == F.col("_part"))
    return positioned.select(*[F.col(f"`{c}`") for c in df.columns],
                             (F.col("_offset") + local + 1).alias(name))
