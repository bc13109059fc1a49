from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellstat.llm.byte_bpe import ByteBpe, default_ranks_path, model_json, read_ranks
from dwellstat.llm.token_edits import TokenTree, counts_after_edits
from tests.llm.test_byte_bpe import PARTS


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(model_json(read_ranks(default_ranks_path())))


def text(size):
    return st.lists(st.sampled_from([*PARTS, "r", "e", "l", " I", "don"]), max_size=size).map("".join)


@settings(max_examples=1500, deadline=None)
@given(start=text(40), edits=st.lists(st.tuples(st.integers(0, 60), st.integers(0, 6), text(4)), max_size=4))
def test_counts_equal_a_full_encoding(codec, start, edits):
    tree, expected = TokenTree(start, codec), start
    for begin, length, new in edits:
        tree.replace(begin, begin + length, new)
        expected = expected[:begin] + new + expected[begin + length:]
        assert tree.text() == expected
        assert tree.n_tokens == len(codec.encode(expected))


def test_a_long_text_encodes_little_again(codec):
    chance = random.Random(8)
    expected = "Some words, and some  more.\n" * 5000
    tree = TokenTree(expected, codec)
    for _ in range(200):
        begin = chance.randrange(len(expected))
        tree.replace(begin, begin + 5, "it's ")
        expected = expected[:begin] + "it's " + expected[begin + 5:]
    assert tree.text() == expected
    assert tree.n_tokens == len(codec.encode(expected))
    assert tree.encoded_chars < 200 * 60


def test_odd_rows(spark, codec):
    rows = [(1, "a b c", [(0, 1, "xyz")]), (2, None, [(5, 9, "new")]), (3, "", None), (None, "a b", []), (4, "a b", [None, (1, None, None), (None, 1, None)]),
            (4, "a b", [None, (1, None, None), (None, 1, None)])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, stop: int, text: string>>")
    found = sorted((str(r.doc_id), r.n_tokens_before, r.n_tokens) for r in counts_after_edits(documents).collect())
    size = lambda t: len(codec.encode(t))
    assert found == sorted([("1", size("a b c"), size("xyz b c")), ("2", 0, size("new")), ("3", 0, 0), ("None", 2, 2), ("4", 2, size(" b")), ("4", 2, size(" b"))])
    assert counts_after_edits(documents.limit(0)).count() == 0
