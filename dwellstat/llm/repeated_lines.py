"""Lines that repeat across documents.

Each line is reduced to a 128-bit hash of its stripped, lower-cased text. The
hashes are dealt out by range and sorted by hash, document and position, and
each partition is then read as a stream: a run of equal hashes shows in how many
documents a line stands and where it stands first. Only positions travel; the
result is one compressed bitmap per document with a bit for every line to keep.

The splitters also use the document, so a line that a third of all documents
share is spread over many partitions. Such a run crosses partition borders; a
first look at the outermost runs of each partition (two rows a partition) gives
their totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.text import cut, row_key, utf8


def line_keep_bitmaps(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      min_chars: int = 1, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``doc_id, row_key, keep_bits`` for every document that loses lines; see :func:`keep_bits`.

    Lines of at least ``min_chars`` characters that stand in at least
    ``min_documents`` documents lose all their copies, or with ``keep_first``
    all but the first one in order of document id and position. White space
    around a line and the case of A-Z do not count. A null text is one empty
    line. Repeated rows count as one document and share one bitmap row; a row
    without an id is a document like any other. An empty table gives an empty
    result.
    """
    doc_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("doc_id"), row_key(F.col(id_column), F.col(text_column)).alias("row_key"),
                             F.col(text_column).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _line_hashes(batch, min_chars)

    lines = texts.mapInArrow(
        hashed, f"high long, low long, doc_id {doc_type}, row_key long, n_lines int, positions array<int>")
    order = ("high", "low", "doc_id", "row_key")
    ranked = cut(lines.repartitionByRange(*order).sortWithinPartitions(*order))

    totals: dict[tuple[int, int], list[int]] = {}
    edges = ranked.select("high", "low", "row_key").mapInArrow(_outer_runs, "high long, low long, part int, documents long")
    for high, low, part, count in edges.collect():
        known = totals.setdefault((high, low), [0, part])
        known[0] += count
        known[1] = min(known[1], part)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _repeated(batches, totals, min_documents, keep_first)

    dropped = ranked.mapInArrow(repeated, f"doc_id {doc_type}, row_key long, n_lines int, positions array<int>")
    per_document = dropped.groupBy("doc_id", "row_key").agg(
        F.first("n_lines").alias("n_lines"), F.flatten(F.collect_list("positions")).alias("positions"))
    return per_document.select("doc_id", "row_key", _bitmap()("n_lines", "positions").alias("keep_bits"))


def without_repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                           **limits) -> DataFrame:
    """All rows and columns of ``documents`` with the repeated lines cut from the text, as ``document``.

    Further columns: ``n_lines`` before and ``n_dropped``. A null text that
    loses nothing stays null. Takes the limits of :func:`line_keep_bitmaps`.
    """
    bitmaps = line_keep_bitmaps(documents, id_column=id_column, text_column=text_column, **limits).alias("b")
    d = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                         row_key(F.col(id_column), F.col(text_column)).alias("row_key")).alias("d")
    joined = d.join(bitmaps, F.col("d.doc_id").eqNullSafe(F.col("b.doc_id"))
                    & (F.col("d.row_key") == F.col("b.row_key")), "left")
    shorter = joined.select("document", "text", _apply()("text", "keep_bits").alias("cut"))
    return shorter.select(
        F.col("document").withField(f"`{text_column}`", F.when(F.col("cut.n_dropped") > 0, F.col("cut.text")).otherwise(F.col("text")))
        .alias("document"),
        "cut.n_lines", "cut.n_dropped")


def keep_bits(bitmap: bytes, n_lines: int) -> np.ndarray:
    """The bitmap as one boolean per line, true for lines that stay."""
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines).astype(bool)


def _line_hashes(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    rows, high, low, sizes, positions = [], [], [], [], []
    for row, text in enumerate(utf8(batch.column("text"))):
        lines = text.split(b"\n")
        found: dict[bytes, list[int]] = {}
        for position, line in enumerate(lines):
            found.setdefault(line.strip().lower(), []).append(position)
        for key, places in found.items():
            if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
                continue
            digest = xxhash.xxh3_128_digest(key)
            high.append(int.from_bytes(digest[:8], "big", signed=True))
            low.append(int.from_bytes(digest[8:], "big", signed=True))
            rows.append(row)
            sizes.append(len(lines))
            positions.append(places)
    at = pa.array(rows, pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(high, pa.int64()), pa.array(low, pa.int64()), batch.column("doc_id").take(at), batch.column("row_key").take(at),
         pa.array(sizes, pa.int32()), pa.array(positions, pa.list_(pa.int32()))],
        names=["high", "low", "doc_id", "row_key", "n_lines", "positions"])


def _outer_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of documents in the first and the last run of a partition."""
    first = current = None
    first_count = count = 0
    row = None
    for batch in batches:
        for high, low, key in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (high, low) != current:
                if first is None or current == first:
                    first, first_count = (first or (high, low)), count
                current, count, row = (high, low), 0, None
            if key != row:
                count, row = count + 1, key
    if current is None:
        return
    runs = {current: count} if current == first else {first: first_count, current: count}
    part = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pylist(
        [{"high": high, "low": low, "part": part, "documents": n} for (high, low), n in runs.items()],
        schema=pa.schema([("high", pa.int64()), ("low", pa.int64()), ("part", pa.int32()), ("documents", pa.int64())]))


def _repeated(batches: Iterator[pa.RecordBatch], totals: dict, min_documents: int,
              keep_first: bool) -> Iterator[pa.RecordBatch]:
    """The rows of runs that reach ``min_documents``; at most that many rows of a run wait for the decision."""
    part = TaskContext.get().partitionId()
    current = row = None
    waiting: list[tuple[int, bool]] = []
    held: list[pa.RecordBatch] = []
    seen, total = 0, None
    for batch in batches:
        out_rows: list[int] = []
        firsts: set[int] = set()
        keys = zip(*(batch.column(name).to_pylist() for name in ("high", "low", "row_key")), strict=True)
        for at, (high, low, key) in enumerate(keys):
            if (high, low) != current:
                current, row, seen = (high, low), None, 0
                waiting, held = [], []
                total = totals.get(current)
            if key == row:
                continue
            row, seen = key, seen + 1
            is_first = seen == 1 and (total is None or total[1] == part)
            if total is None and seen < min_documents:
                waiting.append((at, is_first))
                continue
            if total is not None and total[0] < min_documents:
                continue
            for place, leads in waiting:
                out_rows.append(place)
                if leads:
                    firsts.add(place)
            waiting = []
            if held:
                yield from (_positions(old, keep_first) for old in held)
                held = []
            out_rows.append(at)
            if is_first:
                firsts.add(at)
        if out_rows:
            yield _positions((batch.take(pa.array(out_rows)), [at in firsts for at in out_rows]), keep_first)
        if waiting:
            held.append((batch.take(pa.array([at for at, _ in waiting])), [leads for _, leads in waiting]))
            waiting = []


def _positions(rows: tuple[pa.RecordBatch, list[bool]], keep_first: bool) -> pa.RecordBatch:
    batch, firsts = rows
    batch = batch.select(["doc_id", "row_key", "n_lines", "positions"])
    if not (keep_first and any(firsts)):
        return batch
    places = [p[1:] if leads else p for p, leads in zip(batch.column("positions").to_pylist(), firsts, strict=True)]
    return batch.set_column(3, "positions", pa.array(places, pa.list_(pa.int32())))


def _bitmap():
    @F.pandas_udf("binary")
    def bitmap(n_lines: pd.Series, positions: pd.Series) -> pd.Series:
        out = []
        for n, places in zip(n_lines, positions, strict=True):
            keep = np.ones(n, bool)
            keep[np.asarray(places, np.int64)] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pd.Series(out, dtype=object)

    return bitmap


def _apply():
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def apply(text: pd.Series, bitmap: pd.Series) -> pd.DataFrame:
        out = []
        for value, bits in zip(text, bitmap, strict=True):
            value = value or ""
            if bits is None:
                out.append((None, value.count("\n") + 1, 0))
                continue
            lines = value.split("\n")
            keep = keep_bits(bits, len(lines))
            out.append(("\n".join([line for line, stays in zip(lines, keep, strict=True) if stays]), len(lines), int((~keep).sum())))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return apply
