from __future__ import annotations

import hashlib
from collections import defaultdict

from dwellstat.llm.exact_copies import exact_copies
from tests.llm.conftest import ODD


def content(text):
    return (text or "").translate({ord(c): None for c in " \t\n\x0b\f\r"})


def test_groups_match_brute_force(odd_documents):
    groups = defaultdict(list)
    for doc_id, text in ODD:
        groups[content(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = sorted(
        (str(doc_id), str(min(groups[content(text)])[3]), len(groups[content(text)]), hashlib.sha256(content(text).encode()).hexdigest())
        for doc_id, text in ODD)
    rows = exact_copies(odd_documents).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == expected
    kept = [r for r in rows if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_hot_content_has_one_winner_across_salts(spark):
    rows = spark.range(500).selectExpr("id + 7 as doc_id", "if(id = 300, ' same  text', 'same text') as text").repartition(8)
    result = exact_copies(rows, salts=16).collect()
    assert {r.keep_id for r in result} == {307}
    assert [r.doc_id for r in result if r.kept] == [307]
    assert {r.group_size for r in result} == {500}


def test_no_rows(no_documents):
    assert exact_copies(no_documents).count() == 0
