"""Quality of texts from random-indexing word vectors and a small network.

Every token owns a sparse random index vector. The vector of a token is the sum
of the index vectors that stand next to it anywhere in the corpus, so tokens with
like neighbours get like vectors. Tokens share a table of fixed size by hash,
which bounds what travels between tasks. A document is the mean and spread of
its token vectors; a two-layer network turns them into a probability, whose
temperature is set on labelled documents that the network did not learn from.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.text import utf8

TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xFF]+|[^\sA-Za-z0-9\x80-\xFF]+")
SLOTS = 1 << 14
SIZE = 64
NONZERO = 4
FEATURES = 2 * SIZE + 3
CHUNK = 256
#: Tokens gathered before they are added up; the arrays for that take some 40 bytes a token.
ADDED_TOKENS = 250_000


def _index() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few numbers in each slot's index vector that are not zero."""
    chance = np.random.default_rng(7)
    return chance.integers(0, SIZE, (SLOTS, NONZERO)), chance.choice([-1.0, 1.0], (SLOTS, NONZERO))


def _tokens(text: bytes) -> list[int]:
    return [crc32(token) % SLOTS for token in TOKEN.findall(text)]


def word_vectors(documents: DataFrame, *, text_column: str = "text") -> np.ndarray:
    """Unit vectors of all slots, learned from the neighbours in every document."""
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index()
        total = np.zeros(SLOTS * SIZE)

        def add(left: array, right: array) -> None:
            a, b = np.array(left, np.int64), np.array(right, np.int64)
            for center, other in ((a, b), (b, a)):
                for k in range(NONZERO):
                    total[:] += np.bincount(center * SIZE + places[other, k], signs[other, k], len(total))

        left, right = array("H"), array("H")

        for batch in batches:
            for text in utf8(batch.column(0)):
                found = _tokens(text)
                left.extend(found[:-1])
                right.extend(found[1:])
                if len(left) > ADDED_TOKENS:
                    add(left, right)
                    left, right = array("H"), array("H")
        add(left, right)
        yield _chunks(enumerate(total.astype(np.float32).reshape(-1, CHUNK * SIZE)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(values, np.float32)
        yield _chunks(totals.items())

    schema = "chunk int, sums binary"
    rows = documents.select(text_column).mapInArrow(neighbours, schema).repartition("chunk").mapInArrow(summed, schema).collect()
    table = np.zeros((SLOTS // CHUNK, CHUNK * SIZE), np.float32)
    for chunk, values in rows:
        table[chunk] = np.frombuffer(values, np.float32)
    table = table.reshape(SLOTS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def _chunks(chunks) -> pa.RecordBatch:
    rows = [(number, values.tobytes()) for number, values in chunks]
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.int32()), pa.array([x[1] for x in rows], pa.binary())], names=["chunk", "sums"])


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the token vectors, variety and shortness; zeros for a text without tokens."""
    found = _tokens(text)
    if not found:
        return np.zeros(FEATURES, np.float32)
    slots, counts = np.unique(found, return_counts=True)
    share = (counts / len(found)).astype(np.float32)
    mean = share @ vectors[slots]
    spread = np.sqrt(np.maximum(share @ vectors[slots] ** 2 - mean**2, 0))
    return np.concatenate([mean, spread, np.array([len(slots) / len(found), len(found) ** -0.5, share @ share], np.float32)])


class Network(NamedTuple):
    """Two layers, the scaling of their input, and the temperature of the result."""

    center: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(features) / self.temperature, -50, 50)))

    def logit(self, features: np.ndarray) -> np.ndarray:
        scaled = _with_one((features - self.center) / self.scale)
        return _with_one(np.tanh(scaled @ self.inner)) @ self.outer


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], axis=1)


def fit_network(features: np.ndarray, labels: np.ndarray, *, hidden: int = 32, epochs: int = 60, decay: float = 1e-4) -> Network:
    """A network for labels 0 and 1. Every fifth row is kept back to set the temperature.

    With one class or none, every probability is the smoothed share of label 1.
    """
    chance = np.random.default_rng(3)
    width = features.shape[1]
    center, scale = (features.mean(0), features.std(0) + 1e-3) if len(features) else (np.zeros(width), np.ones(width))
    inner, outer = chance.normal(0, width**-0.5, (width + 1, hidden)), np.zeros(hidden + 1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    outer[-1] = np.log(share / (1 - share))
    network = Network(center, scale, inner, outer, 1.0)
    if len(set(labels.tolist())) < 2:
        return network
    order = chance.permutation(len(labels))
    apart, learned = np.split(order, [len(order) // 5])
    scaled = _with_one((features - center) / scale)
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in (inner, outer)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(chance.permutation(learned), max(1, len(learned) // 128)):
            step += 1
            middle = np.tanh(scaled[rows] @ inner)
            error = (1 / (1 + np.exp(-np.clip(_with_one(middle) @ outer, -50, 50))) - labels[rows]) / len(rows)
            slopes = (scaled[rows].T @ (np.outer(error, outer[:-1]) * (1 - middle**2)) + decay * inner, _with_one(middle).T @ error + decay * outer)
            for layer, slope, (first, second) in zip((inner, outer), slopes, moments, strict=True):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                layer -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    logits, truth = network.logit(features[apart]), labels[apart]
    loss = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).sum() for t in np.geomspace(0.5, 20, 60)}
    return network._replace(temperature=min(loss, key=loss.get) if len(apart) else 1.0)


def quality_scores(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", max_labelled: int = 20_000) -> DataFrame:
    """``document, score``: every row with the probability of label 1, from its text alone.

    ``labels`` names the documents to learn from by id. The word vectors come
    from all documents, the network from at most ``max_labelled`` labelled ones,
    chosen by a hash. Ids only find the texts. Null labels and ids and labels of
    unknown documents are not used; of several labels for one id the smallest
    counts. A null text counts as empty and has a score like any other; repeated
    rows have equal scores. Without labels every score is one half. An empty
    table gives an empty result.
    """
    context = documents.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(documents, text_column=text_column))
    network = context.broadcast(fit_network(*_examples(documents, labels, vectors, id_column, text_column, label_column, max_labelled)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([pooled((text or "").encode(), vectors.value) for text in texts]).reshape(-1, FEATURES)
        return pd.Series(network.value.probability(rows))

    return documents.select(F.struct("*").alias("document"), score(text_column).alias("score"))


def _examples(documents: DataFrame, labels: DataFrame, vectors, id_column: str, text_column: str, label_column: str,
              max_labelled: int) -> tuple[np.ndarray, np.ndarray]:
    """Pooled vectors and labels of at most ``max_labelled`` documents, evenly from all labels."""
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("doc_id")).agg(
        F.min(label_column).cast("int").alias("label"))
    share = int(2**31 * min(1.0, max_labelled / max(1, known.count())))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < share).limit(max_labelled)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(text, vectors.value).tobytes() for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "features"])

    rows = texts.select("label", "text").mapInArrow(features, "label int, features binary").limit(max_labelled).collect()
    rows.sort()
    return np.array([np.frombuffer(row.features, np.float32) for row in rows], np.float32).reshape(-1, FEATURES), np.array([row.label for row in rows], np.int64)
