"""Groups of words that are spellings of one another, found with k-d trees over letter counts.

Inserting, deleting or replacing one character changes a word's letter counts by
one or two in all. Words are therefore points, one axis for each letter, and the
words one edit away from a word lie within that distance. A k-d tree halves the
points of one length again and again by the count of some letter. A search enters
only the boxes that it can reach, one search for each pair of lengths, and the
order of letters is checked at the end.

Spark holds the upper part of each tree: its boxes, made from a bounded sample,
deal the words to tasks. Each word is stored in one box and asks in every box
within its reach, which are few. A task continues the tree below its box.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.text import cut, stored

SMALL = "abcdefghijklmnopqrstuvwxyz"
#: All Latin-1 bytes but letters, with accents or without, become blanks.
BLANKED = bytes(at if chr(at).isascii() and chr(at).isalpha() or at >= 0xC0 else 32 for at in range(256))
#: Distinct words that a task counts before it passes them on.
MAX_COUNTED = 500_000
#: Words of the sample that places the upper boxes. It sets the speed alone, not the result.
SAMPLE = 100_000
BOX_WORDS = 20_000
LEAF_WORDS = 64
#: Axes: the 26 letters, and six that other characters share. Counts above 3 lie on the border; both only shorten distances.
OTHERS, HIGHEST = 6, 3
AXES = len(SMALL) + OTHERS


def spelling_variants(documents: DataFrame, *, text_column: str = "text", min_chars: int = 5, min_count: int = 3,
                      min_ratio: float = 2, box_words: int = BOX_WORDS) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    Words are unbroken runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower
    case, of at least ``min_chars`` characters and found ``n`` times, at least
    ``min_count``.
    Words are near if one inserted, deleted or replaced character turns one into
    the other; ``n_near`` counts them. ``form`` is the most frequent near word,
    the first in character order among equals, if it is found at least
    ``min_ratio`` times as often, which must be more than once; else null.
    ``root`` follows the forms to the last one.

    Null, empty and repeated texts count as they stand, so a repeated row counts
    its words again. No words give an empty result; other columns are ignored.
    """
    if min_ratio <= 1:
        raise ValueError("forms must be more frequent than their variants, or they could go in circles")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(batches, min_chars)

    counted = documents.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "words")
    near = near_words(words, box_words).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("rareness"), F.col("best"))).alias("near"))
    named = F.col("near.rareness") <= -min_ratio * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(named, F.col("near.best")).alias("form"),
        F.when(named, -F.col("near.rareness")).alias("form_n")), "near-words")
    roots = _roots(known.where("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def latin_words(text: str) -> list[bytes]:
    """The runs of Latin letters in a text, as Latin-1 bytes."""
    return text.encode("latin-1", "replace").translate(BLANKED).split()


def _counted(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Words and how often they were found, each once or a few times a task."""
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        kept = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= min_chars}
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            counts.update(word.lower() for word in latin_words(text.as_py() or ""))
            if len(counts) > MAX_COUNTED:
                yield rows()
    yield rows()


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms; every step doubles the distance looked ahead."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = cut(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def near_words(words: DataFrame, box_words: int = BOX_WORDS) -> DataFrame:
    """``word, n_near, best_n, best`` from distinct ``word, n``: near words counted, and the most frequent one; several rows a word."""
    trees = words.sparkSession.sparkContext.broadcast(_upper_trees(words, box_words))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _deal(batch, trees.value)

    dealt = words.select("word", "n").mapInArrow(deal, "size int, box int, part int, word string, n long, inside boolean")
    return stored(dealt.groupBy("size", "box", "part").applyInArrow(_search_box, "word string, n_near long, best_n long, best string"), "near-word-parts")


class LetterTree:
    """Boxes of letter counts that halve a set of words over and over. Together they cover all counts."""

    def __init__(self, counts: np.ndarray, leaf_words: int):
        self.splits: list[tuple[int, int, int, int]] = []
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf_words)

    def _grow(self, counts: np.ndarray, members: np.ndarray, leaf_words: int) -> int:
        """The number of a split, or of a leaf as its complement."""
        if len(members) > leaf_words:
            seen = counts[members[::len(members) // 1000 + 1]]
            low = np.stack([(seen <= most).sum(axis=0) for most in range(HIGHEST)])
            most, axis = np.unravel_index(np.argmin(np.abs(low - len(seen) / 2)), low.shape)
            left = counts[members, axis] <= most
            if left.any() and not left.all():
                at = len(self.splits)
                self.splits.append((0, 0, 0, 0))
                self.splits[at] = (int(axis), int(most), self._grow(counts, members[left], leaf_words), self._grow(counts, members[~left], leaf_words))
                return at
        self.leaves.append(members)
        return ~(len(self.leaves) - 1)

    def reached(self, counts: np.ndarray, gained: int, lost: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the words that get into its box by gaining and losing up to so many letters."""
        nothing = np.zeros(len(counts), np.int8)
        waiting = [(self.root, np.arange(len(counts)), nothing, nothing, [(0, HIGHEST)] * AXES)]
        while waiting:
            at, asking, up, down, box = waiting.pop()
            if not len(asking):
                continue
            if at < 0:
                yield ~at, asking
                continue
            axis, most, left, right = self.splits[at]
            own, (low, high) = counts[asking, axis], box[axis]
            fewer = down + np.maximum(own - most, 0) - np.maximum(own - high, 0)
            near = fewer <= lost
            waiting.append((left, asking[near], up[near], fewer[near], [*box[:axis], (low, most), *box[axis + 1:]]))
            more = up + np.maximum(most + 1 - own, 0) - np.maximum(low - own, 0)
            near = more <= gained
            waiting.append((right, asking[near], more[near], down[near], [*box[:axis], (most + 1, high), *box[axis + 1:]]))


def _characters(words: list[str], size: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size)


def _letter_counts(characters: np.ndarray) -> np.ndarray:
    axes = np.where((characters >= ord("a")) & (characters <= ord("z")), characters - ord("a"), len(SMALL) + characters % OTHERS)
    flat = np.arange(len(axes))[:, None] * AXES + axes
    return np.minimum(np.bincount(flat.ravel(), minlength=len(axes) * AXES), HIGHEST).reshape(-1, AXES).astype(np.int8)


def _upper_trees(words: DataFrame, box_words: int) -> dict[int, tuple[LetterTree, np.ndarray]]:
    """For each length of words, the tree of boxes and the number of parts that each box is cut into."""
    lengths = {row.size: row["count"] for row in words.groupBy(F.length("word").alias("size")).count().collect()}
    share = max(1, -(-sum(lengths.values()) // SAMPLE))
    sample: dict[int, list[str]] = {}
    for row in words.where(F.pmod(F.xxhash64("word", F.lit(5)), F.lit(share)) == 0).select("word").collect():
        sample.setdefault(len(row.word), []).append(row.word)
    trees = {}
    for size, count in lengths.items():
        known = sample.get(size, [])
        weight = count / max(1, len(known))
        counts = _letter_counts(_characters(known, size)) if known else np.zeros((0, AXES), np.int8)
        tree = LetterTree(counts, max(1, int(box_words / weight)))
        tree.leaves = [len(members) for members in tree.leaves]
        trees[size] = tree, np.maximum(1, np.ceil(np.array(tree.leaves) * weight / box_words / 2).astype(int))
    return trees


def _by_size(words: list[str]) -> dict[int, list[int]]:
    places: dict[int, list[int]] = {}
    for at, word in enumerate(words):
        places.setdefault(len(word), []).append(at)
    return places


def _deal(batch: pa.RecordBatch, trees: dict[int, tuple[LetterTree, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Each word once in the box where it lies, and in all boxes of its own and the next smaller length that it can reach."""
    words = batch.column("word").to_pylist()
    for size, places in _by_size(words).items():
        places = np.array(places)
        counts = _letter_counts(_characters([words[at] for at in places], size))
        homes = np.zeros(len(places), int)
        for box, lying in trees[size][0].reached(counts, 0, 0):
            homes[lying] = box
        for other, gained in ((size, 1), (size - 1, 0)):
            if other not in trees:
                continue
            tree, parts = trees[other]
            for box, asking in tree.reached(counts, gained, 1):
                home = (homes[asking] == box) & (other == size)
                rows = batch.take(pa.array(places[asking]))
                own_part = np.array([_part(words[at], parts[box]) for at in places[asking]]) if parts[box] > 1 else np.zeros(len(asking), int)
                for part in range(parts[box]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(asking), number, np.int32)) for number in (other, box, part)]
                        + [rows.column("word"), rows.column("n"), pa.array(home & (own_part == part))],
                        names=["size", "box", "part", "word", "n", "inside"])


def _part(word: str, parts: int) -> int:
    """Deals words with equal letter counts, which no box can part."""
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % parts


def _search_box(table: pa.Table) -> pa.Table:
    """Near words among those in the box and those that ask there."""
    size = table.column("size")[0].as_py()
    words, n = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    inside = np.flatnonzero(table.column("inside").to_numpy())
    lengths = np.array([len(word) for word in words])
    pairs = [np.zeros((2, 0), int)]
    if len(inside):
        stored_words = _characters(words[inside].tolist(), size)
        tree = LetterTree(_letter_counts(stored_words), LEAF_WORDS)
        bits = _as_bits(_letter_counts(stored_words))
        for asked, gained in ((size, 1), (size + 1, 0)):
            asking = np.flatnonzero(lengths == asked)
            if not len(asking):
                continue
            own = _characters(words[asking].tolist(), asked)
            counts = _letter_counts(own)
            own_bits = _as_bits(counts)
            for leaf, some in tree.reached(counts, gained, 1):
                members = tree.leaves[leaf]
                for start in range(0, len(some), step := max(1, 2**20 // len(members))):
                    few = some[start:start + step]
                    right, left = np.divmod(np.flatnonzero(_apart(bits[:, members], own_bits[:, few]) <= 1 + gained), len(few))
                    left, right = few[left], members[right]
                    near = _one_edit(own, stored_words, left, right)
                    found = np.stack((asking[left[near]], inside[right[near]]))
                    pairs.append(found)
                    if asked > size:
                        pairs.append(found[::-1])
    one, other = np.concatenate(pairs, axis=1)
    place = np.empty(len(words), int)
    place[np.argsort(words)] = np.arange(len(words))
    order = np.lexsort((place[other], -n[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.diff(one, prepend=-1))
    return pa.table({"word": pa.array(words[one[first]], pa.string()), "n_near": pa.array(np.diff(first, append=len(one)), pa.int64()),
                     "best_n": pa.array(n[other[first]], pa.int64()), "best": pa.array(words[other[first]], pa.string())})


def _as_bits(counts: np.ndarray) -> np.ndarray:
    """Counts as rows of ones, so that unequal bits measure the distance."""
    ones = (counts[:, :, None] > np.arange(HIGHEST)).reshape(len(counts), -1)
    packed = np.packbits(ones, axis=1)
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64).T)


def _apart(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between letter counts, each of one side with each of the other."""
    return sum(np.bitwise_count(one[:, None] ^ other) for one, other in zip(some, others))


def _one_edit(longer: np.ndarray, shorter: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of rows differ by exactly one replaced character, or by one that only the longer has."""
    near = np.zeros(len(left), bool)
    size = shorter.shape[1]
    for start in range(0, len(left), step := max(1, 2**22 // size)):
        one, other = longer[left[start:start + step]], shorter[right[start:start + step]]
        equal = one[:, :size] == other
        if longer.shape[1] == size:
            near[start:start + step] = equal.sum(axis=1) == size - 1
        else:
            same_end = (one[:, 1:] == other)[:, ::-1]
            near[start:start + step] = np.logical_and.accumulate(equal, axis=1).sum(axis=1) + np.logical_and.accumulate(same_end, axis=1).sum(axis=1) >= size
    return near
