"""Benchmark passages inside documents.

All word windows of the benchmark texts go into one Aho-Corasick automaton, and
each document is read through it once. Normalised words are the letters of the
automaton: every distinct benchmark word is one character, so a document becomes
a short string with one character per word, and a match position is a word
number, which maps back to character offsets of the original text.

The benchmark is a stated, small set. It travels to the tasks in blocks of at
most ``block_words`` words with an automaton each, so memory stays bounded
whatever its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellstat.llm.text import utf8

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
OTHER_WORD = "\0"
MAX_LETTERS = 0x10F000
SURROGATES = range(0xD800, 0xE000)


class PassageFinder:
    """An automaton over the ``window``-word passages of benchmark items; a shorter item is one passage."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.letters: dict[bytes, str] = {}
        passages: dict[str, set[str]] = {}
        for item, text in items:
            words = text.translate(WORD_BYTES).split()
            coded = "".join(self.letters.setdefault(word, _letter(len(self.letters) + 1)) for word in words)
            for start in range(max(1, len(coded) - window + 1) if coded else 0):
                passages.setdefault(coded[start:start + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for passage, found in passages.items():
            self.automaton.add_word(passage, (len(passage), frozenset(found)))
        if passages:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, int, frozenset[str]]]:
        """First word, last word + 1 and items of every occurrence."""
        if not len(self.automaton):
            return []
        letter = self.letters.get
        coded = "".join([letter(word, OTHER_WORD) for word in words])
        return [(end + 1 - length, end + 1, items) for end, (length, items) in self.automaton.iter(coded)]


def contaminated_spans(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", window: int = 13,
                       block_words: int = 1_000_000, carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``document, n_words, n_hit, items, spans``.

    ``document`` holds the id, or the columns that ``carry`` names.

    ``n_hit`` counts words inside any occurrence of a benchmark passage.
    ``items`` are the ids of the items found, as text in text order, and
    ``spans`` the ``start`` and ``stop`` character offsets of the hit stretches
    in the original text. Case of A-Z and punctuation do not count. A null text
    has no words. A null item id is written as empty text; items that share an
    id count as one. Repeated documents give repeated rows. An empty benchmark
    hits nothing.
    """
    broadcasts = [documents.sparkSession.sparkContext.broadcast(block)
                  for block in _blocks(benchmark, item_column, item_text_column, block_words)]
    carried = documents.select(F.struct(*(carry or [id_column])).alias("document"), F.col(text_column).alias("text"))
    result = T.StructType.fromDDL("n_words long, n_hit long, items array<string>, spans array<struct<start: int, stop: int>>")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [PassageFinder(block.value, window) for block in broadcasts]
        for batch in batches:
            found = [_document(text, finders) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()),
                 pa.array([x[2] for x in found], pa.list_(pa.string())), pa.array([x[3] for x in found], SPANS)],
                names=["document", "n_words", "n_hit", "items", "spans"])

    return carried.mapInArrow(scan, T.StructType([carried.schema["document"], *result.fields]))


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _letter(number: int) -> str:
    """A distinct character for each number; the range that UTF-16 reserves is left out."""
    return chr(number if number < SURROGATES.start else number + len(SURROGATES))


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, block_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of at most ``block_words`` words, or one item where that is longer."""
    block: list[tuple[str, bytes]] = []
    size = 0
    rows = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")), F.coalesce(F.col(text_column), F.lit("")))
    for item, text in rows.toLocalIterator():
        words = len(text) // 2 + 1
        if block and size + words > min(block_words, MAX_LETTERS):
            yield block
            block, size = [], 0
        block.append((item, text.encode()))
        size += words
    if block:
        yield block


def _document(text: bytes, finders: list[PassageFinder]) -> tuple[int, int, list[str], list[dict[str, int]]]:
    words = text.translate(WORD_BYTES).split()
    found = sorted((hit for finder in finders for hit in finder.find(words)), key=lambda hit: hit[:2])
    if not found:
        return len(words), 0, [], []
    stretches: list[list[int]] = []
    for start, stop, _ in found:
        if stretches and start <= stretches[-1][1]:
            stretches[-1][1] = max(stop, stretches[-1][1])
        else:
            stretches.append([start, stop])
    places = [match.span() for match in WORD.finditer(text.translate(WORD_BYTES))]
    spans, chars, at = [], 0, 0
    for start, stop in stretches:
        first, last = places[start][0], places[stop - 1][1]
        begin = chars + len(text[at:first].decode("utf-8", "replace"))
        chars, at = begin + len(text[first:last].decode("utf-8", "replace")), last
        spans.append({"start": begin, "stop": chars})
    return len(words), sum(stop - start for start, stop in stretches), sorted(set().union(*(hit[2] for hit in found))), spans
