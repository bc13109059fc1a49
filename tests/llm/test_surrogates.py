"""All names, numbers and secrets here are made up for the test."""

from __future__ import annotations

import re

from dwellstat.llm.surrogates import with_surrogates
from tests.llm.conftest import ODD

TEXTS = [
    "Write to Anna.Bell7@mail3.example.com or +1 (217) 555-7713.", "Again: anna.bell7@MAIL3.example.com, +12175557713!",
    "Card 4012888888881881 from 10.20.30.40, not 4012-8888-8888-1882.", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
    "Mrs. Clara Vogel met Mr Peter Vogel and Dr Vogel.", "Господин Иванов 10.20.30.40", "nothing here 1.2.3 or 999.1.1.1", "10.20.30.40",
]


def replaced(spark, secret="k", texts=TEXTS):
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    rows = with_surrogates(documents, secret=secret).collect()
    assert {r.document.key for r in rows} <= {"clash"}
    return {r.document.doc_id: (r.document.text, r.n_replaced) for r in rows}


def test_formats_coreference_and_distinctness(spark):
    new = replaced(spark)
    assert [new[i][1] for i in range(8)] == [2, 2, 3, 1, 3, 2, 0, 1]
    mail, phone = re.fullmatch(r"Write to ([A-Z][a-z]{3}\.[A-Z][a-z]{3}\d@[a-z]{4}\d\.[a-z]{7}\.com) or (\+1 \(\d{3}\) \d{3}-\d{4})\.", new[0][0]).groups()
    assert mail.lower() in new[1][0].lower() and "+" + re.sub(r"\D", "", phone) in new[1][0]
    cards = re.fullmatch(r"Card (4\d{15}) from (\d+\.\d+\.\d+\.\d+), not (4\d{3}-\d{4}-\d{4}-\d{4})\.", new[2][0]).groups()
    assert cards[0] != cards[2].replace("-", "") and new[7][0] == cards[1] != "10.20.30.40"
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[3][0]) and new[3][0] != TEXTS[3]
    her, family, his, again, third = re.fullmatch(r"Mrs\. (\w+a) (\w+) met Mr (\w+o) (\w+) and Dr (\w+)\.", new[4][0]).groups()
    assert family == again == third != "Vogel" and her != his
    assert re.fullmatch(r"Господин [А-Я][а-я]+ \d+\.\d+\.\d+\.\d+", new[5][0])
    assert new[6][0] == TEXTS[6]
    assert replaced(spark, "other")[0] != new[0] == replaced(spark)[0]


def test_phone_numbers_in_many_forms(spark):
    numbers = ["+44 20 7946 0958", "+33 1 23 45 67 89", "+49 170 12345678", "+1.555.123.4567", "(555) 123-4567", "555-123-4567", "+44 (0)20 7946-0958",
               "01 23 45 67 89", "(020) 7946 0958", "0170/12345678", "+15551234567"]
    others = ["on 01.02.2020 10:30", "1234-555-123-4567", "0.123456789", "pages 100-200", "+12 of 2020"]
    new = replaced(spark, texts=[f"Call {n}, now" for n in numbers] + others + ["+49 170 12345678 10.20.30.40"])
    found = [new[i][0].removeprefix("Call ").removesuffix(", now") for i in range(len(numbers))]
    for old, made in zip(numbers, found, strict=True):
        assert made != old and re.sub(r"\d", "0", made) == re.sub(r"\d", "0", old)
    digits = [re.sub(r"\(0\)|\D", "", made) for made in found]
    assert [d[:2] for d in digits[:3]] == ["44", "33", "49"] and "(0)" in found[6]
    assert digits[0] == digits[6] and digits[3] == digits[10] == "1" + digits[4] == "1" + digits[5]
    assert [new[len(numbers) + i] for i in range(len(others))] == [(text, 0) for text in others]
    assert new[len(numbers) + len(others)][1] == 2


def test_names_without_a_title_and_with_several(spark):
    new = replaced(spark, texts=["Weber rang. Dr Anna Weber came. Weber said WEBER and Anna's, not Webern.", "Dr John Smith is Mr John Smith. John left.",
                                 "Prof John Weber", "Weber met nobody"])
    first, given, family, again, loud, hers = re.fullmatch(r"(\w+) rang\. Dr (\w+) (\w+) came\. (\w+) said (\w+) and (\w+)'s, not Webern\.", new[0][0]).groups()
    assert first == family == again == loud.capitalize() != "Weber" and loud.isupper() and given == hers != "Anna"
    john, smith, same, too, alone = re.fullmatch(r"Dr (\w+o) (\w+) is Mr (\w+) (\w+)\. (\w+) left\.", new[1][0]).groups()
    assert john == same == alone != "John" and smith == too != "Smith"
    assert new[2][0] == f"Prof {john} {family}" and new[3] == ("Weber met nobody", 0)


def test_many_addresses_stay_distinct(spark):
    """With 2,000 short local parts, first guesses collide; the check must part them."""
    texts = [f"a{i % 10}@b.c{i // 10}.de" for i in range(100)] + [f"x{i}@y.de" for i in range(900)]
    new = replaced(spark, texts=texts)
    assert len({text for text, _ in new.values()}) == 1000
    assert not {text for text, _ in new.values()} & set(texts)


def test_odd_rows(spark, odd_documents, no_documents):
    rows = with_surrogates(odd_documents, secret="k").collect()
    assert sorted(str(r.document.text) for r in rows) == sorted(str(t) for _, t in ODD)
    assert with_surrogates(no_documents, secret="k").count() == 0


def test_more_entities_than_a_format_has_room_for(spark):
    """All addresses of one letter at a domain of one letter; their form has only 256 surrogates."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    real = [f"{one}@{two}.de" for one in letters for two in letters]
    rows = with_surrogates(spark.createDataFrame(list(enumerate(real)), "doc_id long, text string"), secret="k").collect()
    made = {r.document.text for r in rows}
    assert len(made) == len(real) and not made & {*real}
    assert all(re.fullmatch(r"\d{0,6}[a-z]@[a-z]\.de", text) for text in made)
