"""Near-duplicate embeddings: every pair whose cosine reaches a limit, found by comparing tiles.

All vectors are turned into the principal axes of a sample, leading axes first.
That changes no cosine, but most of a vector's length now lies in few numbers.
A tile of vectors is compared with another on the leading axes first; what the
others can add is at most the product of the two remaining lengths, which enters
as one further number. Only rows and columns that can still reach the limit are
compared on more axes, and in the end on the original numbers in double precision.

Spark deals the vectors into blocks and pairs the blocks, so that a task holds two
of them. A task counts each vector's partners and joins what it found into
groups. It passes on one row per linked vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.components import connected_components
from dwellstat.llm.text import stored

#: Numbers in the largest block: 64 MB in double precision.
BLOCK_NUMBERS = 2**23
TILE = 2048
#: Vectors, and numbers in them, that the principal axes are learned from. They set the speed alone, not the result.
SAMPLE, SAMPLE_NUMBERS = 5000, 2**21
#: What rounding may take from a cosine in single precision.
SLACK = 1e-4


def near_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding",
                 min_cosine: float = 0.9) -> DataFrame:
    """One row per input row: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked when their cosine is at least ``min_cosine``.
    ``n_links`` counts the vectors linked with this one, ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the vector of that id.

    A vector that is null, empty, zero or holds a null or non-finite number links
    with nothing, and neither does one without an id, whose component is null and
    which is kept. Vectors of different lengths are not linked. A repeated row is a
    further vector: it is linked with its twin and has the same component. An
    empty table gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    number = "float" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "double"
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = stored(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("vec_id"), F.col(vector_column).cast(f"array<{number}>").alias("vector"),
    ).withColumn("vector", F.when(sound, F.col("vector"))), "vectors")
    compared = rows.where("vector is not null").withColumn("size", F.size("vector"))
    count, longest = compared.agg(F.count("*"), F.max("size")).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    # Enough pairs of blocks for every core, and more once a block would outgrow its task.
    blocks = max(math.ceil(count * longest / BLOCK_NUMBERS), min(math.ceil(count / TILE), max(1, math.isqrt(2 * spark.sparkContext.defaultParallelism))))
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = compared.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).select("*", partner)
    paired = dealt.select("row", "vec_id", "vector", "size", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    axes, id_type = spark.sparkContext.broadcast(_principal_axes(compared, min(SAMPLE, SAMPLE_NUMBERS // longest + 1))), rows.schema["vec_id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        return _compare_blocks(table, axes.value, min_cosine)

    found = stored(paired.groupBy("size", "low", "high").applyInArrow(
        compare, f"row long, links long, left {id_type}, right {id_type}"), "near-vector-links")
    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select("left", "right"))
    component = F.coalesce("component", "vec_id")
    return rows.select("row", "vec_id").join(links, "row", "left").join(components, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _principal_axes(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """An orthogonal matrix for each length of vectors in a bounded sample, leading axes first."""
    sample: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("row", F.lit(7))).limit(count).select("size", "vector").collect():
        sample.setdefault(row.size, []).append(row.vector)
    return {size: np.linalg.eigh(unit.T @ unit)[1][:, ::-1] for size, unit in ((size, _unit(np.array(rows))) for size, rows in sample.items())}


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; the greatest number is taken out first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Block:
    """Vectors of one block, sorted by the leading axis."""

    def __init__(self, table: pa.Table, axes: np.ndarray | None):
        vectors = table.column("vector").combine_chunks()
        unit = _unit(vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64))
        turned = unit if axes is None else unit @ axes
        order = np.argsort(turned[:, 0], kind="stable")
        self.table, self.unit, turned = table.take(pa.array(order)), unit[order], turned[order]
        self.leading = turned[:, 0]
        self.stages = []
        for axis in (16, 32):
            if axis < turned.shape[1]:
                rest = np.linalg.norm(turned[:, axis:], axis=1)
                self.stages.append(np.column_stack((turned[:, :axis], rest)).astype(np.float32))

    def __len__(self) -> int:
        return len(self.unit)


def _compare_blocks(table: pa.Table, axes: dict[int, np.ndarray], limit: float) -> pa.Table:
    """Partners of each vector, and a link from it to another one of its group, for two blocks or one with itself."""
    low, high, size = (table.column(name)[0].as_py() for name in ("low", "high", "size"))
    own = np.asarray(table.column("block")) == low
    alone = low == high
    if not alone and (own.all() or not own.any()):  # one of the two blocks is empty
        return _linked(table, np.zeros(len(own), np.int64), np.arange(len(own)))
    first = _Block(table.filter(pa.array(own)), axes.get(size))
    second = first if alone else _Block(table.filter(pa.array(~own)), axes.get(size))
    shift = 0 if alone else len(first)
    links = np.zeros(shift + len(second), np.int64)
    group = np.arange(shift + len(second))
    for left, right in _close_pairs(first, second, limit, alone):
        links += np.bincount(left, minlength=len(links)) + np.bincount(right + shift, minlength=len(links))
        _join(group, left, right + shift)
    return _linked(first.table if alone else pa.concat_tables([first.table, second.table]), links, group)


def _close_pairs(first: _Block, second: _Block, limit: float, alone: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked vectors, tile by tile; each pair once."""
    reach = math.sqrt(max(0.0, 2 - 2 * limit)) + SLACK
    for top in range(0, len(first), TILE):
        for start in range(top if alone else 0, len(second), TILE):
            rows, columns = np.arange(top, min(top + TILE, len(first))), np.arange(start, min(start + TILE, len(second)))
            if first.leading[rows[0]] - second.leading[columns[-1]] > reach or second.leading[columns[0]] - first.leading[rows[-1]] > reach:
                continue
            for mine, theirs in zip(first.stages, second.stages):
                possible = mine[rows] @ theirs[columns].T >= limit - SLACK
                if alone and top == start:
                    possible &= rows[:, None] != columns
                rows, columns = rows[possible.any(axis=1)], columns[possible.any(axis=0)]
            if len(rows) and len(columns):
                left, right = np.nonzero(first.unit[rows] @ second.unit[columns].T >= limit)
                left, right = rows[left], columns[right]
                if alone:
                    left, right = left[left < right], right[left < right]
                yield left, right


def _join(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Gives both ends of every pair the same group number."""
    while True:
        ends = np.unique(np.stack((np.minimum(group[left], group[right]), np.maximum(group[left], group[right]))), axis=1)
        low, high = ends[:, ends[0] != ends[1]]
        if not len(low):
            return
        renamed = np.arange(len(group))
        np.minimum.at(renamed, high, low)
        while not np.array_equal(renamed, renamed[renamed]):
            renamed = renamed[renamed]
        group[:] = renamed[group]


def _linked(table: pa.Table, links: np.ndarray, group: np.ndarray) -> pa.Table:
    """One row for each vector with partners."""
    at = np.flatnonzero(links)
    ids = table.column("vec_id")
    return pa.table({"row": table.column("row").take(pa.array(at)), "links": pa.array(links[at]),
                     "left": ids.take(pa.array(at)), "right": ids.take(pa.array(group[at]))})
