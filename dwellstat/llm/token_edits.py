"""Token counts of documents that are being edited.

Pre-tokens are encoded one by one, so a document's count is a sum over them. A
segment tree keeps the characters and tokens of groups of pre-tokens. An edit
finds its place through the tree, splits and encodes only the touched region with
the little context that can change with it, and updates the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.byte_bpe import PRE_TOKEN, ByteBpe, default_ranks_path, model_json, read_ranks
from dwellstat.llm.text import utf8

GROUP = 64
#: A pre-token can depend on so many characters after it, and a contraction on so many from its start.
LOOK_AHEAD, CONTRACTION = 2, 3


class TokenTree:
    """The pre-tokens of a text in groups, under a binary tree with the sums of characters and tokens."""

    def __init__(self, text: str, bpe: ByteBpe):
        self.bpe = bpe
        pieces = bpe.pieces(text)
        self.groups = [pieces[start:start + GROUP] for start in range(0, len(pieces), GROUP)] or [[]]
        self.size = 1 << (len(self.groups) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        if pieces:
            counts = np.array([(len(piece), bpe.count(piece)) for piece in pieces], np.int64)
            self.sums[self.size:self.size + len(self.groups)] = np.add.reduceat(counts, np.arange(0, len(pieces), GROUP))
        for first in (1 << level for level in reversed(range(self.size.bit_length() - 1))):
            self.sums[first:2 * first] = self.sums[2 * first:4 * first].reshape(first, 2, 2).sum(axis=1)
        self.encoded_chars = 0

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def n_chars(self) -> int:
        return int(self.sums[1, 0])

    def text(self) -> str:
        return "".join(piece for group in self.groups for piece in group)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Puts ``text`` where the characters from ``start`` to ``stop`` were; both are cut to the text's length."""
        start = min(max(start, 0), self.n_chars)
        stop = min(max(stop, start), self.n_chars)
        group, place, begin = self._find(max(start - LOOK_AHEAD, 0))
        old, more = [], 2
        rest = self._from(group, place)
        length = 0
        while True:
            for piece in rest:
                old.append(piece)
                length += len(piece)
                if begin + length >= stop:
                    more -= 1
                    if more < 0:
                        break
            else:
                more = -1
            at_end = begin + length == self.n_chars
            joined = "".join(old)
            changed = joined[:start - begin] + text + joined[stop - begin:]
            found = self._split(changed, old, start - begin + len(text), len(changed) - length, at_end)
            if found:
                break
            more = len(old)
        new, replaced = found
        self.encoded_chars += sum(map(len, new))
        self._put(group, place, replaced, new)

    def _split(self, changed: str, old: list[str], edited: int, shift: int, at_end: bool) -> tuple[list[str], int] | None:
        """New pre-tokens up to the first border behind the edit that was one before, and how many old ones they replace."""
        borders = {0: 0}
        position = 0
        for number, piece in enumerate(old, start=1):
            position += len(piece)
            borders[position + shift] = number
        new, position = [], 0
        for match in PRE_TOKEN.finditer(changed):
            if not at_end and match.start() + CONTRACTION > len(changed) or not at_end and match.end() + LOOK_AHEAD > len(changed):
                return None
            new.append(match[0])
            position = match.end()
            if position >= edited and position in borders:
                return new, borders[position]
        return (new, len(old)) if at_end else None

    def _find(self, position: int) -> tuple[int, int, int]:
        """Group and place of the pre-token that holds a character, and its first character."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if position >= before + self.sums[node, 0] and self.sums[node + 1, 0]:
                before += int(self.sums[node, 0])
                node += 1
        group = node - self.size
        for place, piece in enumerate(self.groups[group]):
            if position < before + len(piece):
                return group, place, before
            before += len(piece)
        last = len(self.groups[group]) - 1
        return (group, last, before - len(self.groups[group][last])) if last >= 0 else (group, 0, before)

    def _from(self, group: int, place: int) -> Iterator[str]:
        yield from self.groups[group][place:]
        for later in self.groups[group + 1:]:
            yield from later

    def _put(self, group: int, place: int, replaced: int, new: list[str]) -> None:
        while replaced or new:
            pieces = self.groups[group]
            gone = pieces[place:place + replaced]
            replaced -= len(gone)
            pieces[place:place + len(gone)] = new
            change = np.array([sum(map(len, new)) - sum(map(len, gone)), sum(map(self.bpe.count, new)) - sum(map(self.bpe.count, gone))])
            node = self.size + group
            while node:
                self.sums[node] += change
                node //= 2
            group, place, new = group + 1, 0, []


def counts_after_edits(documents: DataFrame, ranks_path: str | None = None, *, id_column: str = "doc_id", text_column: str = "text",
                       edits_column: str = "edits") -> DataFrame:
    """``doc_id, n_tokens_before, n_tokens, encoded_chars`` of documents with a list of edits.

    ``edits`` is an array of ``start, stop, text``: one after the other, the
    characters from ``start`` to ``stop`` of the text as it is by then give way
    to ``text``. ``encoded_chars`` counts the characters that had to be encoded
    again.

    A null text counts as empty, a null list as no edits, a null text in an edit
    as a deletion; places beyond the end mean the end, null places the start.
    Repeated rows give repeated rows and an empty table an empty result.
    """
    model = documents.sparkSession.sparkContext.broadcast(model_json(read_ranks(ranks_path or default_ranks_path())))
    doc_type = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(model.value)
        for batch in batches:
            rows = []
            for text, edits in zip(utf8(batch.column("text")), batch.column("edits").to_pylist(), strict=True):
                tree = TokenTree(text.decode("utf-8", "replace"), bpe)
                before = tree.n_tokens
                for edit in edits or ():
                    if edit:
                        tree.replace(edit["start"] or 0, edit["stop"] or 0, edit["text"] or "")
                rows.append((before, tree.n_tokens, tree.encoded_chars))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([row[k] for row in rows], pa.int64()) for k in range(3))],
                                             names=["doc_id", "n_tokens_before", "n_tokens", "encoded_chars"])

    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(edits_column).alias("edits")).mapInArrow(
        count, f"doc_id {doc_type}, n_tokens_before long, n_tokens long, encoded_chars long")
