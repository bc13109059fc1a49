from __future__ import annotations

import random

import pytest

from dwellstat.llm.components import connected_components
from dwellstat.llm.near_copies import near_copies
from tests.llm.conftest import ODD


def joined(nodes, links):
    parent = {node: node for node in nodes}

    def top(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {node: top(node) for node in nodes}


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, similarity):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    ids = sorted(sets)
    close = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    groups = joined(ids, close)
    return {doc_id: (len(sets[doc_id]), groups[doc_id]) for doc_id in ids}


def edited(chance, words, edits):
    words = list(words)
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_shingles", [4_000_000, 1500])
def test_groups_match_brute_force(spark, block_shingles):
    """Groups of copies at every distance, so that many links lie just above or below the limit."""
    chance = random.Random(11)
    rows = []
    for size in (60, 25, 8, 2):
        words = [f"w{chance.randrange(10**6)}" for _ in range(80)]
        rows += [edited(chance, words, chance.randrange(9)) for _ in range(size)]
    rows += [" ".join(f"x{chance.randrange(10**6)}" for _ in range(50)) for _ in range(30)] + rows[:5] + ["one two", "One  two", "one", "", None]
    chance.shuffle(rows)
    rows = list(enumerate(rows, start=3))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    result = near_copies(documents, shingle_words=3, similarity=0.85, block_shingles=block_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(rows, 3, 0.85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)


def test_odd_rows(odd_documents, no_documents):
    result = near_copies(odd_documents).collect()
    assert len(result) == len(ODD)
    component = {r.doc_id: r.component_id for r in result}
    assert component[2] == 1 and component[8] == 7 and component[3] == 3 and component[5] == 5
    assert all(r.kept and r.component_id is None for r in result if r.doc_id is None)
    assert near_copies(no_documents).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = [*chain, *star, (7, 7), (3, 4), (4, 3), (200, 300), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "left long, right long")).collect()
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert {r.node: r.component for r in found} == joined({n for link in real for n in link}, real)
    assert len(found) == len({r.node for r in found})
