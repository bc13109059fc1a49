"""Stretches of a text that repeat the same words over and over, such as a phrase printed fifty times.

A run is a stretch of words in which every word equals the one ``period`` words
before it, at least three periods long and as long as it can be.

Short periods are found by comparing the words with themselves at that distance.
Longer ones come from minimizers at several scales. At a scale, each short
sequence of words has a hash, and the least hash of every window marks its
position. Within a run these marks repeat at the distance of one period, because
equal windows have equal minima. The sequences are as long as the longest period
of the scale less one, so that none occurs twice within a period: the next equal
mark is then exactly one period away. Such a pair is a seed, which is extended
word by word to both sides. The work grows with the length of a text times its
logarithm, however repetitive the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.text import utf8

MIN_REPEATS = 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def without_periodic_runs(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                          min_words: int = 24) -> DataFrame:
    """One row per input row: ``doc_id, n_words, runs, collapsed``.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists
    ``start, length, period`` by start, then period, of every run of at least
    ``min_words`` words and three periods; ``period`` is the smallest one.
    ``collapsed`` holds the words, joined by one blank, without those that a run
    repeats after its first period.

    A null, empty or blank text has no words, no runs and an empty ``collapsed``.
    Each row is judged by itself, so repeated rows and missing ids change
    nothing. An empty table gives an empty result; other columns are ignored.
    """
    doc_type = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield _scan(batch.slice(start, 500), min_words)

    found = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        scan, f"doc_id {doc_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def _scan(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    sizes, runs, texts = [], [], []
    for text in utf8(batch.column("text")):
        words = text.split()
        known: dict[bytes, int] = {}
        codes = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
        found = find_runs(codes, min_words)
        if found:
            repeated = np.zeros(len(words), bool)
            for start, length, period in found:
                repeated[start + period:start + length] = True
            words = [words[at] for at in np.flatnonzero(~repeated)]
        sizes.append(len(codes))
        runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
        texts.append(b" ".join(words))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.binary())],
        names=["doc_id", "n_words", "runs", "collapsed"])


def find_runs(codes: np.ndarray, min_words: int = 24) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a sequence of numbers."""
    longest = len(codes) // MIN_REPEATS
    if len(codes) < min_words or not longest:
        return []
    short = min(max(1, min_words // MIN_REPEATS), longest)
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, short + 1):
        for start, length in _stretches(codes, period):
            if length >= max(min_words, MIN_REPEATS * period):
                periods.setdefault((start, length), period)
    if longest > short:
        for period, start, length in _long_runs(codes, short + 1, longest):
            if length >= max(min_words, MIN_REPEATS * period):
                periods[start, length] = min(period, periods.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in periods.items())


def _stretches(codes: np.ndarray, period: int) -> list[tuple[int, int]]:
    """Start and length of the longest stretches in which words ``period`` apart are equal."""
    equal = np.zeros(len(codes) - period + 2, np.int8)
    equal[1:-1] = codes[period:] == codes[:-period]
    edges = np.flatnonzero(np.diff(equal))
    return [(int(start), int(stop - start) + period) for start, stop in zip(edges[::2], edges[1::2])]


def _long_runs(codes: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """``period, start, length`` of stretches with periods in the given range, found from equal minimizers.

    Every sequence in a run but those of its last period comes again later, so
    the number of sequences that do bounds the periods worth looking for.
    """
    level, width = _mixed(codes.astype(np.uint64) + np.uint64(1), np.uint64(0)), 1
    while 2 * width <= shortest:
        level, width = _mixed(level[:-width], level[width:]), 2 * width
    longest = min(longest, (len(level) - len(np.unique(level)) + width - 1) // 2)
    while shortest <= longest:
        size = shortest + shortest // 2
        while 2 * width <= size:
            level, width = _mixed(level[:-width], level[width:]), 2 * width
        sequences = _mixed(level[:len(codes) - size + 1], level[size - width:])
        marks = _minimizers(sequences, 2 * shortest - size + 1)
        values = sequences[marks]
        order = np.argsort(values, kind="stable")
        apart = np.diff(marks[order])
        seeds = np.flatnonzero((np.diff(values[order]) == 0) & (apart >= shortest) & (apart <= size + 1))
        known: dict[int, int] = {}
        for at, period in sorted(zip(marks[order][seeds].tolist(), apart[seeds].tolist())):
            if at >= known.get(period, 0):
                stop = _equal_until(codes, at, period)
                back = len(codes) - at - period
                start = at - (_equal_until(codes[::-1], back, period) - back)
                known[period] = max(stop, at + 1)
                yield period, start, stop - start + period
        shortest = size + 2


def _mixed(left: np.ndarray, right) -> np.ndarray:
    """A hash of two hashes in this order."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _minimizers(values: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the least value of some window; all of them where several tie."""
    least = _sliding(values, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), window, np.maximum) == values)


def _sliding(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value of each window, from running values within blocks of that size."""
    count = len(values) - window + 1
    padded = np.concatenate((values, np.full(-len(values) % window, values[-1]))).reshape(-1, window)
    onward = pick.accumulate(padded, axis=1).ravel()
    backward = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(backward[:count], onward[window - 1:window - 1 + count])


def _equal_until(codes: np.ndarray, at: int, period: int) -> int:
    """The first position from ``at`` on whose word differs from the one ``period`` later."""
    size = 64
    while True:
        later = codes[at + period:at + period + size]
        unequal = np.flatnonzero(codes[at:at + len(later)] != later)
        if len(unequal):
            return at + int(unequal[0])
        at += len(later)
        if len(later) < size:
            return at
        size *= 2
