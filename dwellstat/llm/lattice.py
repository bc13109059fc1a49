"""Probability of a text under a subword lattice.

An existing vocabulary of word pieces spans a lattice over every word: each path
from its first to its last byte is one segmentation. The pieces have unigram
scores, and a forward recursion in log space adds up all paths, so the result is
the marginal probability of the word, not that of its best segmentation.

The scores are estimated from the training documents by expectation
maximisation. Words and lines seen there are arcs of the lattice too, with their
discounted share of all words and lines; what the discount of lines frees goes
to words, and what that of words frees goes to the pieces, which can spell
anything. So the model is a proper distribution over texts.

Words that make up at least a millionth of all training words are scored inside
the tasks. The others, of which each is rare, meet their scores in a shuffle.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.text import row_key, stored, utf8

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
#: There can't be more words than this that make up one in so many words each.
FREQUENT_WORDS = 1_000_000
#: Bytes of the words, filled up to the longest, that are scored at once.
SCORED_BYTES = 400_000
#: A byte no word contains marks where a word begins. Counted alone it stands for the end of a text.
BEGIN = b" "


def default_pieces_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a vocabulary file, lower-cased, as bytes; those that stand for a byte become that byte."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {bytes([value]) for value in range(256)}
    for number in range(vocabulary.get_piece_size()):
        if not (vocabulary.is_control(number) or vocabulary.is_unknown(number) or vocabulary.is_byte(number)):
            pieces.add(vocabulary.id_to_piece(number).replace("▁", " ").encode().lower())
    return sorted(piece for piece in pieces if BEGIN not in piece[1:])


def lattice_scores(documents: DataFrame, learn: Column, pieces_path: str | None = None, *, id_column: str = "doc_id",
                   text_column: str = "text", rounds: int = 2) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of each document.

    ``learn`` marks the rows to learn from. Tokens are lower-cased words and one
    end per text; ``n_known`` counts those met in training. ``score`` is the
    log10 probability of the text under the lattice, ``base_score`` that under
    add-one smoothed token frequencies. The file with the pieces defaults to the
    one in TOKENIZER_DIR; ``rounds`` is the number of estimation steps for their
    scores.

    A null text counts as empty, which is one empty line. Rows repeated exactly
    count in training each time but give one result row; a row without an id is
    a document like any other. With nothing to learn from, the pieces have equal
    scores. An empty table gives an empty result.
    """
    context = documents.sparkSession.sparkContext
    pieces = context.broadcast(read_pieces(pieces_path or default_pieces_path()))
    texts = documents.select(F.col(id_column).alias("doc_id"), row_key(F.col(id_column), F.col(text_column)).alias("row_key"),
                             F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    units = stored(
        texts.select("text", "learn").mapInArrow(_count_units, "line boolean, hash long, word binary, count long")
        .groupBy("line", "hash", "word").agg(F.sum("count").alias("count")), "lattice-units")
    words, lines = units.where("not line"), units.where("line")
    tokens, ends = _totals(words), words.where(F.col("word") == BEGIN).agg(F.sum("count")).first()[0] or 0
    spelled, written = _totals(words.where(F.col("word") != BEGIN)), _totals(lines)

    scores = np.full(len(pieces.value), -math.log(len(pieces.value)))
    for _ in range(rounds if spelled.total else 0):
        scores = _estimate(words.where((F.col("count") > 0) & (F.col("word") != BEGIN)), pieces, scores)
    scores = context.broadcast(scores)

    line_end = (written.total + 1) / (written.total + spelled.total + 2)
    least = max(1, spelled.total / FREQUENT_WORDS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces.value, scores.value)
        for batch in batches:
            values, counts = batch.column("word").to_pylist(), batch.column("count").to_numpy()
            found = np.empty(len(values))
            for rows in _by_length(values):
                found[rows] = lattice.forward([BEGIN + values[row] for row in rows])
            found = np.logaddexp(np.log(np.maximum(counts - spelled.discount, 1e-300) / max(spelled.total, 1)), math.log(spelled.freed) + found)
            base = np.log10((counts + 1) / (tokens.total + tokens.distinct + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), pa.array([word if count >= least else None for word, count in zip(values, counts, strict=True)], pa.binary()),
                 pa.array((counts > 0).astype(np.int32)), pa.array(base), pa.array((found + math.log1p(-line_end)) / math.log(10))],
                names=["hash", "word", "known", "base", "score"])

    scored = stored(words.where(F.col("word") != BEGIN).select("hash", "word", "count").mapInArrow(
        score, "hash long, word binary, known int, base double, score double"), "lattice-words")
    frequent = context.broadcast(scored.where("word is not null").select("word", "base", "score").toArrow())

    doc_type = documents.schema[id_column].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        places = {word: place for place, word in enumerate(table.column("word").to_pylist())}
        base, value = (np.append(table.column(name).to_numpy(), 0.0) for name in ("base", "score"))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield _look_up(batch.slice(start, 500), places, base, value)

    parts = texts.select("doc_id", "row_key", "text").mapInArrow(
        look_up, f"hash long, doc_id {doc_type}, row_key long, line int, line_hash long, words int, known int, base double, score double")
    rare = scored.where("word is null").select("hash", F.col("known").alias("r_known"), F.col("base").alias("r_base"), F.col("score").alias("r_score"))
    is_line = F.col("line_hash").isNotNull()
    of_line = parts.join(rare, "hash", "left").groupBy("doc_id", "row_key", "line").agg(
        F.max("line_hash").alias("hash"), F.sum(is_line.cast("int")).alias("copies"), F.sum("words").alias("words"),
        *(F.sum(F.when(is_line, F.col(name)).otherwise(F.col(f"r_{name}"))).alias(name) for name in ("known", "base", "score")))
    counted = of_line.join(lines.select("hash", "count"), "hash", "left")
    # Both ways to write a line, summed in log space: as a line seen in training, or word by word.
    seen = F.log10(F.greatest(F.coalesce("count", F.lit(0)) - written.discount, F.lit(1e-300)) / (written.total + ends + 1))
    goes_on = written.total / (written.total + ends + 1) if written.total else 0.5
    spell = F.col("score") / F.col("copies") + math.log10(line_end) + math.log10(written.freed * goes_on)
    either = F.greatest(seen, spell) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(seen - spell)))
    end_base = math.log10((ends + 1) / (tokens.total + tokens.distinct + 1))
    end_score = math.log10(1 - goes_on)
    return counted.groupBy("doc_id", "row_key").agg(
        (F.sum((F.col("words") / F.col("copies")).cast("long")) + 1).alias("n_tokens"),
        (F.sum((F.col("known") / F.col("copies")).cast("long")) + int(ends > 0)).alias("n_known"),
        F.lit(tokens.total).cast("long").alias("train_tokens"),
        (F.sum(F.col("base") / F.col("copies")) + end_base).alias("base_score"),
        (F.sum(either) + end_score).alias("score")).drop("row_key")


class _Totals(NamedTuple):
    """Of units with a count: how many there are, how many differ, and the absolute discount for unseen ones."""

    total: int
    distinct: int
    discount: float
    freed: float


def _totals(units: DataFrame) -> _Totals:
    total, distinct, once, twice = units.agg(
        F.coalesce(F.sum("count"), F.lit(0)), *(F.coalesce(F.sum(F.expr(test).cast("long")), F.lit(0)) for test in ("count > 0", "count = 1", "count = 2"))).first()
    discount = (once + 1) / (once + 2 * twice + 2)
    return _Totals(total, distinct, discount, discount * distinct / total if total else 1.0)


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and lines in training texts; words of other texts come with a count of 0."""
    words: Counter[bytes] = Counter()
    lines: Counter[int] = Counter()
    others: set[bytes] = set()

    def rows() -> pa.RecordBatch:
        counts = [*words.items(), *((word, 0) for word in others if word not in words)]
        hashes = [_signed(word) for word, _ in counts]
        return pa.RecordBatch.from_arrays(
            [pa.array([False] * len(counts) + [True] * len(lines)), pa.array([*hashes, *lines], pa.int64()),
             pa.array([*(word for word, _ in counts), *([None] * len(lines))], pa.binary()),
             pa.array([*(count for _, count in counts), *lines.values()], pa.int64())],
            names=["line", "hash", "word", "count"])

    for batch in batches:
        for text, learn in zip(utf8(batch.column("text")), batch.column("learn").to_pylist(), strict=True):
            text = text.lower()
            if learn:
                words.update(text.split())
                words[BEGIN] += 1
                lines.update(map(_signed, text.split(b"\n")))
            else:
                others.update(text.split())
            if len(words) + len(others) + len(lines) > COUNTED_WORDS:
                yield rows()
                words.clear(), lines.clear(), others.clear()
    if words or others:
        yield rows()


def _estimate(words: DataFrame, pieces, scores: np.ndarray) -> np.ndarray:
    """Scores after one step of expectation maximisation, in which each distinct word counts once."""
    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, used = Lattice(pieces.value, scores), np.zeros(len(scores))
        for batch in batches:
            values = batch.column("word").to_pylist()
            for rows in _by_length(values):
                used += lattice.expected([BEGIN + values[row] for row in rows])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(used))), pa.array(used)], names=["piece", "used"])

    used = np.full(len(scores), 0.1)
    for piece, value in words.select("word").mapInArrow(use, "piece long, used double").groupBy("piece").agg(F.sum("used")).collect():
        used[piece] += value
    return np.log(used / used.sum())


def _by_length(words: list[bytes]) -> Iterator[np.ndarray]:
    """Places of the words from long to short, in groups of bounded size."""
    order = np.argsort([-len(word) for word in words], kind="stable")
    while len(order):
        size = max(1, SCORED_BYTES // (len(words[order[0]]) + 1))
        yield order[:size]
        order = order[size:]


def _look_up(batch: pa.RecordBatch, places: dict[bytes, int], base: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    """One row per line with the sums of its frequent words, and one row per other word."""
    docs, numbers, hashes, lengths, found, others = [], [], [], [], [], []
    for row, text in enumerate(utf8(batch.column("text"))):
        for number, line in enumerate(text.lower().split(b"\n")):
            words = line.split()
            at = [places.get(word, -1) for word in words]
            if -1 in at:
                others.extend([_signed(word) for word, place in zip(words, at, strict=True) if place < 0])
            docs.append(row)
            numbers.append(number)
            hashes.append(_signed(line))
            lengths.append(len(at))
            found.extend(at)
    at, line_of = np.array(found, np.int64), np.repeat(np.arange(len(lengths)), lengths)
    rare = line_of[at < 0]
    size, more = len(lengths), len(rare)
    docs, numbers = np.array(docs, np.int64), np.array(numbers, np.int32)
    rows = pa.array(np.concatenate([docs, docs[rare]]))
    keys = batch.column("row_key").take(rows)
    # A line has no word to join; its own hash spreads it over the shuffle.
    spread = np.array(hashes, np.int64) ^ keys.to_numpy()[:size]

    def filled(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.concat_arrays([pa.array(values, kind), pa.nulls(more, kind)])

    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([spread, np.array(others, np.int64)])), batch.column("doc_id").take(rows), keys,
         pa.array(np.concatenate([numbers, numbers[rare]])), filled(np.array(hashes, np.int64), pa.int64()),
         filled(np.array(lengths, np.int32), pa.int32()), filled(np.bincount(line_of, at >= 0, size).astype(np.int32), pa.int32()),
         filled(np.bincount(line_of, base[at], size), pa.float64()), filled(np.bincount(line_of, value[at], size), pa.float64())],
        names=["hash", "doc_id", "row_key", "line", "line_hash", "words", "known", "base", "score"])


def _signed(value: bytes) -> int:
    return xxhash.xxh3_64_intdigest(value) - 2**63


class Lattice:
    """Forward and backward sums over all segmentations of many words at once."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        hashes = np.array([_hash(piece) for piece in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes, self.scores = hashes[self.order], scores[self.order]
        self.widest = max(map(len, pieces))
        # A first look at 16 bits of the hash rules out most stretches that are no piece.
        self.near = np.zeros(1 << 20, bool)
        self.near[hashes >> np.uint64(44)] = True

    def arcs(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """End, width, words and pieces of all arcs, by end. Words are ordered from long to short."""
        lengths = np.array([len(word) for word in words])
        width = int(lengths[0])
        text = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(len(words), width).astype(np.uint64)
        sums = np.zeros((width + 1, len(words)), np.uint64)
        for at in range(width):
            sums[at + 1] = sums[at] * BASE + text[:, at] + np.uint64(1)
        powers = [np.uint64(pow(int(BASE), size, 2**64)) for size in range(self.widest + 1)]
        for end in range(1, width + 1):
            active = int(np.searchsorted(-lengths, -end, side="right"))
            for size in range(1, min(end, self.widest) + 1):
                hashes = sums[end, :active] - sums[end - size, :active] * powers[size]
                rows = np.flatnonzero(self.near[hashes >> np.uint64(44)])
                places = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
                right = self.hashes[places] == hashes[rows]
                if right.any():
                    yield end, size, rows[right], places[right]

    def forward(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of each word's probability; words are ordered from long to short."""
        table = np.full((len(words[0]) + 1, len(words)), -np.inf)
        table[0] = 0
        for end, size, rows, places in self.arcs(words):
            table[end, rows] = np.logaddexp(table[end, rows], table[end - size, rows] + self.scores[places])
        return table[[len(word) for word in words], np.arange(len(words))]

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is used in the words, by the probability of each segmentation."""
        arcs = list(self.arcs(words))
        lengths, columns = np.array([len(word) for word in words]), np.arange(len(words))
        ahead = np.full((len(words[0]) + 1, len(words)), -np.inf)
        ahead[0] = 0
        for end, size, rows, places in arcs:
            ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[end - size, rows] + self.scores[places])
        behind = np.full_like(ahead, -np.inf)
        behind[lengths, columns] = 0
        total = ahead[lengths, columns]
        used = np.zeros(len(self.scores))
        for end, size, rows, places in reversed(arcs):
            through = behind[end, rows] + self.scores[places]
            used += np.bincount(places, np.exp(ahead[end - size, rows] + through - total[rows]), len(used))
            behind[end - size, rows] = np.logaddexp(behind[end - size, rows], through)
        result = np.empty(len(used))
        result[self.order] = used
        return result


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(BASE) + byte + 1) % 2**64
    return value
