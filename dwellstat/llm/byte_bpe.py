"""Byte-level BPE encoding and decoding of whole texts, batch by batch.

The model runs in the ``tokenizers`` library. It works on characters, so every
byte has a stand-in character; this module maps texts to stand-ins before
encoding and ids back to bytes when decoding. A character may be split over
several tokens, so decoding joins bytes first and only then reads characters.

Texts repeat their words, so each task keeps the ids of pieces it has met, up to
a fixed number. Model and pieces live no longer than the task, so that a worker
which goes on to other work does not hold them.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import models

from dwellstat.llm.text import utf8

#: The split into pre-tokens that belongs to the published rank files.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A blank before other white space or the end; a pre-token starts at every other blank.
UNEVEN_BLANK = re.compile(r" (?:\s|\Z)")
MAX_KNOWN_PIECES = 200_000


def _stand_ins() -> str:
    """A printable character for each byte: itself where it is one, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return "".join(chr(byte if byte in printable else next(free)) for byte in range(256))


STAND_INS = _stand_ins()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def model_json(ranks: dict[bytes, int]) -> str:
    """The ranks as a vocabulary and merges: any two neighbours merge whose union has a rank, lowest first.

    Merges are pairs of ids, so that a task which reads them holds each token once.
    """
    merges = sorted(
        (rank, ranks[token[:cut]], ranks[token[cut:]])
        for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
    return json.dumps({"vocabulary": {token.decode("latin-1").translate(STAND_INS): rank for token, rank in ranks.items()},
                       "left": [left for _, left, _ in merges], "right": [right for _, _, right in merges]})


class ByteBpe:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: str):
        parts = json.loads(model)
        vocabulary: dict[str, int] = parts["vocabulary"]
        shown = {number: token for token, number in vocabulary.items()}
        merges = [(shown[left], shown[right]) for left, right in zip(parts["left"], parts["right"], strict=True)]
        self.model = models.BPE(vocabulary, merges, ignore_merges=True)
        byte_of = {char: byte for byte, char in enumerate(STAND_INS)}
        self.bytes_of = [b""] * (max(shown) + 1)
        for number, token in shown.items():
            self.bytes_of[number] = bytes(byte_of[char] for char in token)
        self.known: dict[str, list[int]] = {}

    def pieces(self, text: str) -> list[str]:
        """The text cut at borders between pre-tokens: at each blank where that is right, else at all of them."""
        if UNEVEN_BLANK.search(text):
            return PRE_TOKEN.findall(text)
        first, *others = text.split(" ")
        return [first] * bool(first) + [" " + other for other in others]

    def encode(self, text: str) -> list[int]:
        pieces, known = self.pieces(text), self.known
        new = {*pieces}.difference(known)
        if new:
            if len(known) + len(new) > MAX_KNOWN_PIECES:
                known.clear()
                new = {*pieces}
            for piece in new:
                known[piece] = self._encode_piece(piece)
        return [number for piece in pieces for number in known[piece]]

    def count(self, piece: str) -> int:
        """The number of tokens of one piece."""
        found = self.known.get(piece)
        if found is None:
            if len(self.known) > MAX_KNOWN_PIECES:
                self.known.clear()
            found = self.known[piece] = self._encode_piece(piece)
        return len(found)

    def _encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece; its pre-tokens are remembered too, as words recur beside other punctuation."""
        found = []
        is_word = piece[0] == " " and piece.isascii() and piece[1:].isalpha()
        for part in [piece] if is_word else PRE_TOKEN.findall(piece):
            ids = self.known.get(part)
            if ids is None:
                ids = [token.id for token in self.model.tokenize(part.encode().decode("latin-1").translate(STAND_INS))]
                self.known[part] = ids
            found += ids
        return found

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join([self.bytes_of[number] for number in ids])

    def offsets(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First character and last character + 1 of each token; a token inside a character covers that character."""
        starts_char = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        char_of_byte = np.cumsum(starts_char) - 1
        ends = np.cumsum([len(self.bytes_of[number]) for number in ids], dtype=np.int64)
        begins = ends - [len(self.bytes_of[number]) for number in ids]
        return (char_of_byte[begins], char_of_byte[ends - 1] + 1) if ids else (ends, ends)


def encode_texts(documents: DataFrame, ranks_path: str | None = None, *, id_column: str = "doc_id",
                 text_column: str = "text", offsets: bool = False) -> DataFrame:
    """One row per document: ``doc_id, ids`` and, if asked for, the character offsets ``starts`` and ``stops``.

    Whole texts are encoded without special tokens. A null or empty text has no
    ids; repeated rows give repeated rows. The file with the ranks is read once
    where the job starts; it defaults to the multilingual one in TOKENIZER_DIR.
    """
    model = documents.sparkSession.sparkContext.broadcast(model_json(read_ranks(ranks_path or default_ranks_path())))
    doc_type = documents.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(model.value)
        for batch in _small(batches):
            texts = [text.decode("utf-8", "replace") for text in utf8(batch.column("text"))]
            ids = [bpe.encode(text) for text in texts]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if offsets:
                places = [bpe.offsets(text, found) for text, found in zip(texts, ids, strict=True)]
                columns |= {"starts": pa.array([x[0] for x in places], pa.list_(pa.int32())),
                            "stops": pa.array([x[1] for x in places], pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {doc_type}, ids array<int>" + ", starts array<int>, stops array<int>" * offsets
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str | None = None, *, ids_column: str = "ids") -> DataFrame:
    """The input rows with the bytes that their ids stand for, as ``decoded``; null ids give no bytes."""
    ranks = read_ranks(ranks_path or default_ranks_path())
    tokens = encoded.sparkSession.sparkContext.broadcast(sorted(ranks, key=ranks.get))
    kept = [column for column in encoded.columns if column != "decoded"]
    source = encoded.select(*kept)
    schema = T.StructType([*source.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            column = batch.column(ids_column)
            ids, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
            texts = [b"".join([tokens.value[number] for number in ids[start:end].tolist()]) for start, end in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return source.mapInArrow(decode, schema)


def _small(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """Slices that keep the ids of one step in bounded memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
