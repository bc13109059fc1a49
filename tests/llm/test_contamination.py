from __future__ import annotations

import random
import re

from dwellstat.llm.contamination import contaminated_spans
from tests.llm.conftest import ODD

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items, window):
    words, hit, found = WORDS.findall(lower(text)), set(), set()
    for item, item_text in items:
        wanted = WORDS.findall(lower(item_text))
        size = min(window, len(wanted))
        passages = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in passages:
                hit |= {*range(i, i + size)}
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_brute_force_in_one_or_many_blocks(spark):
    chance = random.Random(5)
    text = lambda n: "".join(chance.choice(["a", "B", "c1", "é", "naïve"]) + chance.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(chance.randint(1, 9))) for i in range(12)] + [(90, None), (91, "?!"), (92, "A")]
    rows = [(i, text(chance.randint(0, 60))) for i in range(60)] + [(100 + i, t) for i, t in enumerate(t for _, t in ODD[:6])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute_force(t, items, 4) for i, t in rows}
    assert any(hit for _, hit, _ in expected.values())
    for block_words, carry in ((1, None), (1_000_000, ["doc_id", "text"])):
        result = contaminated_spans(documents, benchmark, window=4, block_words=block_words, carry=carry).collect()
        assert {r.document.doc_id: (r.n_words, r.n_hit, r["items"]) for r in result} == expected
        for r in result:
            spans = [dict(rows)[r.document.doc_id][s.start:s.stop] for s in r.spans]
            assert sum(len(WORDS.findall(lower(s))) for s in spans) == r.n_hit


def test_odd_documents_and_empty_benchmark(odd_documents, no_documents, spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    rows = contaminated_spans(odd_documents, nothing).collect()
    assert len(rows) == len(ODD)
    assert {r.n_hit for r in rows} == {0}
    assert contaminated_spans(no_documents, nothing).count() == 0
