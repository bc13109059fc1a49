from __future__ import annotations

import random

from dwellstat.llm.quality import quality_scores
from tests.llm.conftest import ODD


def test_held_out_accuracy(spark):
    """Made-up prose against made-up shouting and lists."""
    chance = random.Random(2)
    words = ["river", "stone", "light", "winter", "the", "of", "and", "a", "house", "walks"]

    def text(good):
        found = [chance.choice(words) for _ in range(chance.randint(20, 80))]
        return " ".join(found) + "." if good else " | ".join(found) if chance.random() < 0.5 else "!! ".join(found).upper()

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 400] + [(None, 0), (3, None), (10**6, 1)], "doc_id long, quality int")
    score = {r.document.doc_id: r.score for r in quality_scores(documents, labels).collect()}
    right = [(score[i] >= 0.5) == label for i, _, label in rows[400:]]
    assert sum(right) / len(right) > 0.97
    few = {r.document.doc_id: r.score for r in quality_scores(documents, labels, max_labelled=100).collect()}
    assert sum((few[i] >= 0.5) == label for i, _, label in rows[400:]) / 200 > 0.9


def test_odd_rows_and_no_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {round(r.score, 6) for r in quality_scores(odd_documents, labels).collect()} == {0.5}
    some = spark.createDataFrame([(1, 1), (3, 0), (7, 0), (6, 1), (11, 1)], "doc_id long, quality int")
    rows = quality_scores(odd_documents, some).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert quality_scores(no_documents, some).count() == 0
