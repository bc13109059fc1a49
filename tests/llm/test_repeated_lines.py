from __future__ import annotations

from collections import defaultdict

import pytest

from dwellstat.llm.repeated_lines import keep_bits, line_keep_bitmaps, without_repeated_lines
from tests.llm.conftest import ODD

SPACE = " \t\n\x0b\f\r"


def key(line):
    return line.strip(SPACE).encode().lower()


def brute_force(rows, min_documents, keep_first):
    places = defaultdict(list)
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0, str(row[1]))):
        for number, line in enumerate((text or "").split("\n")):
            places[key(line)].append(((doc_id, text), number))
    dropped = defaultdict(set)
    for line, found in places.items():
        if line and len({row for row, _ in found}) >= min_documents:
            for row, number in found[1:] if keep_first else found:
                dropped[row].add(number)
    return sorted(
        (str(doc_id), "\n".join(line for n, line in enumerate((text or "").split("\n")) if n not in dropped[doc_id, text]),
         (text or "").count("\n") + 1, len(dropped[doc_id, text])) for doc_id, text in rows)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("min_documents", [2, 3])
def test_matches_brute_force(odd_documents, min_documents, keep_first):
    result = without_repeated_lines(odd_documents, min_documents=min_documents, keep_first=keep_first)
    found = sorted((str(r.document.doc_id), r.document.text or "", r.n_lines, r.n_dropped) for r in result.collect())
    assert found == brute_force(ODD, min_documents, keep_first)
    assert {r.document.row_key for r in result.collect()} == {"clash"}


def test_a_line_in_every_document_crosses_partitions(spark):
    documents = spark.range(400).selectExpr("id as doc_id", "concat('line ', id, '\n Shared \nend ', id div 5) as text").repartition(8)
    rows = without_repeated_lines(documents, min_documents=10, keep_first=True).collect()
    assert sum(r.n_dropped for r in rows) == 399
    assert next(r for r in rows if r.document.doc_id == 0).n_dropped == 0
    rows = without_repeated_lines(documents, min_documents=401).collect()
    assert sum(r.n_dropped for r in rows) == 0


def test_bitmaps_have_a_bit_for_each_line(spark):
    documents = spark.createDataFrame([(1, "a\nb\nc"), (2, "b"), (3, "x")], "doc_id long, text string")
    bits = {r.doc_id: r.keep_bits for r in line_keep_bitmaps(documents, min_documents=2).collect()}
    assert keep_bits(bits[1], 3).tolist() == [True, False, True]
    assert keep_bits(bits[2], 1).tolist() == [False]
    assert 3 not in bits


def test_no_rows(no_documents):
    assert without_repeated_lines(no_documents).count() == 0
