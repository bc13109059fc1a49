from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellstat.llm.lattice import Lattice, lattice_scores
from tests.llm.conftest import ODD


def segmentations(word, pieces):
    if not word:
        yield []
    for piece in pieces:
        if word.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(word[len(piece):], pieces))


def test_forward_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba"]
    scores = np.log(np.array([0.1, 0.2, 0.1, 0.2, 0.2, 0.1, 0.1]))
    value = dict(zip(pieces, np.exp(scores), strict=True))
    words = [b" abababa", b" aba", b" bb", b" c", b" "]
    paths = {word: [(math.prod(value[p] for p in path), path) for path in segmentations(word, pieces)] for word in words}
    lattice = Lattice(pieces, scores)
    assert np.exp(lattice.forward(words)) == pytest.approx([sum(p for p, _ in paths[word]) for word in words])
    used = Counter()
    for word in words[:3]:
        for p, path in paths[word]:
            for piece in path:
                used[piece] += p / sum(p for p, _ in paths[word])
    assert lattice.expected(words[:3]) == pytest.approx([used[piece] for piece in pieces])


def test_counts_and_base_match_brute_force(odd_documents):
    learn = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    tokens = lambda text: [*(text or "").encode().lower().split(), "end"]
    counts = Counter(t for i, text in ODD if i is not None and i % 3 for t in tokens(text))
    total = sum(counts.values())
    expected = {(i, text): (len(tokens(text)), sum(t in counts for t in tokens(text)), total,
                            sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text))) for i, text in ODD}
    rows = lattice_scores(odd_documents, learn).collect()
    assert len(rows) == len(expected)
    found = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in rows)
    assert found == sorted((str(i), n, k, t, round(b, 3)) for (i, _), (n, k, t, b) in expected.items())
    assert all(r.score < 0 for r in rows)


def test_likely_texts_score_higher_and_unseen_words_have_a_score(spark):
    texts = ["the river runs to the sea", "the sea is wide", "a river is long"] * 20 + ["the wide river", "qzx vvkj wqp", "the river runs to the sea"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in lattice_scores(documents, F.col("doc_id") < 60).collect()}
    assert score[62] > score[60] > score[61] > -100


def test_nothing_to_learn_from(odd_documents, no_documents):
    rows = lattice_scores(odd_documents, F.lit(False)).collect()
    assert {r.n_known for r in rows} == {0} and all(math.isfinite(r.score) for r in rows)
    assert lattice_scores(no_documents, F.lit(True)).count() == 0
