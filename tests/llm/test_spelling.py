from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dwellstat.llm import spelling
from dwellstat.llm.spelling import spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:at] + a[at + 1:] == b for at in range(len(a)))


def brute_force(texts, min_chars=5, min_count=3):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(run.translate(lower) for text in texts if text for run in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= min_chars and n >= min_count}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {word: (forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word))) for word, n in counts.items()}


def changed(chance, word):
    at = chance.randrange(len(word))
    letter = chance.choice("abcdeéÀz")
    return chance.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:], word[:at] + letter + word[at:]])


@pytest.mark.parametrize("sample, box_words", [(100_000, 20_000), (300, 25)])
def test_groups_match_brute_force(spark, monkeypatch, sample, box_words):
    """Few letters, so that many words lie close together; chains of variants; words of equal letters."""
    monkeypatch.setattr(spelling, "SAMPLE", sample)
    chance = random.Random(8)
    words = ["".join(chance.choice("abcde") for _ in range(chance.randrange(4, 9))) for _ in range(150)]
    for _ in range(250):
        words.append(changed(chance, chance.choice(words)))
    words += ["".join(chance.sample("abcdefg", 7)) for _ in range(200)] + ["x" * 3000, "x" * 3001, "x" * 2999 + "y"]
    tokens = [word.upper() if chance.random() < 0.2 else word for word in words for _ in range(2 ** chance.randrange(7))]
    chance.shuffle(tokens)
    texts = [" ".join(tokens[at:at + 40]) for at in range(0, len(tokens), 40)] + [None, "", "1 2 3", "Straße ÷×Ààé " * 3]
    result = spelling_variants(spark.createDataFrame([(text, 1) for text in texts], "text string, word int").repartition(3), box_words=box_words).collect()
    expected = brute_force(texts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in result} == expected
    assert len(result) == len(expected) and any(form and form != root for form, root, *_ in expected.values())


def test_without_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",), ("a b 12345",)], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a",)], "text string"), min_ratio=1)
