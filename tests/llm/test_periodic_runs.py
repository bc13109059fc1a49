from __future__ import annotations

import random

import numpy as np

from dwellstat.llm.periodic_runs import find_runs, without_periodic_runs
from tests.llm.conftest import ODD


def brute_force(words, min_words):
    """Every period is tried at every place; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop - start + period >= max(min_words, 3 * period):
                found.setdefault((start, stop - start + period), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(chance):
    """Words of a small or large vocabulary with stretches that repeat, also within one another."""
    size, kinds = chance.randrange(260), chance.choice([1, 2, 3, 5, 50])
    words = [chance.randrange(kinds) for _ in range(size)]
    for _ in range(chance.randrange(4) if size > 30 else 0):
        start = chance.randrange(size)
        period = 1 + chance.randrange((size - start) // 3 + 3)
        for at in range(start + period, min(size, start + period * chance.randrange(2, 9) + chance.randrange(period))):
            words[at] = words[at - period]
    return words


def fibonacci(size):
    """A sequence with very many runs inside one another."""
    before, word = [0], [0, 1]
    while len(word) < size:
        before, word = word, word + before
    return word[:size]


def test_runs_match_brute_force():
    chance = random.Random(3)
    cases = [repetitive(chance) for _ in range(800)] + [fibonacci(size) for size in (30, 100, 700)]
    for min_words in (24, 3, 10):
        for words in cases:
            assert find_runs(np.array(words, np.int64), min_words) == brute_force(words, min_words)


def test_collapsed_text_keeps_the_first_period(spark):
    rows = [(1, "Start " + "buy now cheap " * 20 + "end"), (2, "la " * 23), (3, "la\n" * 24 + "x"), (4, "a b c")]
    result = {r.doc_id: r for r in without_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert result[1].collapsed == "Start buy now cheap end"
    assert [tuple(run) for run in result[1].runs] == [(1, 60, 3)]
    assert result[2].runs == [] and result[2].collapsed == " ".join(["la"] * 23)
    assert [tuple(run) for run in result[3].runs] == [(0, 24, 1)] and result[3].collapsed == "la x"
    assert result[4].n_words == 3


def test_odd_rows(odd_documents, no_documents):
    result = without_periodic_runs(odd_documents).collect()
    assert len(result) == len(ODD)
    by_id = {r.doc_id: r for r in result}
    assert (by_id[3].n_words, by_id[3].runs, by_id[3].collapsed) == (0, [], "")
    assert by_id[5].collapsed == "" and by_id[6].collapsed == dict(ODD)[6]
    assert by_id[7].collapsed == "a long text of many words" and len(by_id[8].runs) == 1
    assert without_periodic_runs(no_documents).count() == 0
