from __future__ import annotations

import os
import subprocess
import sys

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellstat.llm.byte_bpe import ByteBpe, decode_ids, default_ranks_path, encode_texts, model_json, read_ranks
from tests.llm.conftest import ODD

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "the", "'s", "'", " ", "  ", "\n", "\t", "\r\n", "\u0085", " ", " ", "\x1c", "===", "--", "ñ", "ción", "漢", "\U0001f600",
         "²", "٣", "9", ".", "http", "‍", "aaaaaaa", "́"]


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(model_json(read_ranks(default_ranks_path())))


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=read_ranks(default_ranks_path()), special_tokens={})


@settings(max_examples=1500, deadline=None)
@given(text=st.one_of(st.lists(st.sampled_from(PARTS), max_size=15).map("".join), st.text(max_size=30)))
def test_ids_equal_those_of_another_library(codec, reference, text):
    ids = codec.encode(text)
    assert ids == reference.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()
    begins, ends = codec.offsets(text, ids)
    assert all(codec.decode([i]).decode("utf-8", "ignore") in text[b:e] for i, b, e in zip(ids, begins, ends, strict=True))


def test_documents_survive_the_round_trip(odd_documents, no_documents, reference):
    encoded = encode_texts(odd_documents, offsets=True)
    rows = decode_ids(encoded).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for _, t in ODD)
    assert sorted(r.ids for r in rows) == sorted(reference.encode_ordinary(t or "") for _, t in ODD)
    assert all(len(r.starts) == len(r.ids) == len(r.stops) for r in rows)
    assert decode_ids(encode_texts(no_documents)).count() == 0


def test_ranks_file_is_a_parameter(odd_documents):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert encode_texts(odd_documents, other).count() == len(ODD)


def test_loading_the_model_takes_little_memory(tmp_path):
    """Every worker that encodes holds a model, and what loading one takes at its peak is seldom given back."""
    (tmp_path / "model").write_text(model_json(read_ranks(default_ranks_path())))
    code = """
import re, sys
from dwellstat.llm.byte_bpe import ByteBpe
def peak():
    return int(re.search(r"VmHWM:\\s+(\\d+)", open("/proc/self/status").read())[1]) // 1024
model = open(sys.argv[1]).read()
before = peak()
codec = ByteBpe(model)
print(peak() - before)
"""
    run = subprocess.run([sys.executable, "-c", code, tmp_path / "model"], capture_output=True, text=True, check=True,
                         env=os.environ | {"PYTHONPATH": os.getcwd()})
    assert int(run.stdout) < 55, run.stdout
