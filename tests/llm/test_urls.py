from __future__ import annotations

import random

import pytest

from dwellstat.llm.urls import Rule, judged_urls

RULES = [Rule("net", "/", "block"), Rule("shop.net", "/en/", "allow"), Rule("org", "/fr/", "allow")]


def test_rules_hosts_and_paths(spark):
    urls = {1: "http://a.NET/x?y", 2: "https://www.shop.net/en/1#t", 3: "https://shop.net/de/1", 4: "https://myshop.net/en/", 5: "http://x.org/fr/?a",
            6: "http://x.net", 7: None, 8: "", 9: "no address", 10: "http://a.net?u=http://b.org/fr/", 11: "http://planet/", 12: "ü://É.org/fr/é"}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in urls.items()], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in judged_urls(pages, RULES, ["casino"]).collect()}
    assert found == {
        1: ("a.net", "/x", "net/"), 2: ("www.shop.net", "/en/1", "shop.net/en/"), 3: ("shop.net", "/de/1", "net/"), 4: ("myshop.net", "/en/", "net/"),
        5: ("x.org", "/fr/", "org/fr/"), 6: ("x.net", "", None), 7: ("", "", None), 8: ("", "", None), 9: ("", "", None),
        10: ("a.net", "", None), 11: ("planet", "/", None), 12: ("É.org", "/fr/é", "org/fr/")}
    assert judged_urls(pages.limit(0), RULES, ["casino"]).count() == 0


def test_models_find_rejects_without_a_listed_term(spark):
    """Made-up hosts; the last rejects share letters with the listed ones but not the term."""
    chance = random.Random(4)
    name = lambda: "".join(chance.choice(["ri", "ver", "sto", "ne", "lan", "d"]) for _ in range(4))
    urls = [f"http://{name()}.com/en/{i}" for i in range(400)] + [f"http://casino-win{i % 7}.com/bonus/{i}" for i in range(100)]
    urls += [f"http://cas1no-win{i}.com/bonus/{i}" for i in range(10)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdict = {r.page_id: r.verdict for r in judged_urls(pages, [], ["casino"], accepted_loss=0.03).collect()}
    assert sum(verdict[i] == "block" for i in range(400)) <= 12
    assert all(verdict[i] == "block" for i in range(400, 510))


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_rejects_are_found_among_many_varied_addresses(spark, count):
    """Made-up addresses with word slugs and short ids; every twentieth host holds the listed term."""
    chance = random.Random(count)
    word = lambda least, most: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=chance.randint(least, most)))
    words = [word(3, 9) for _ in range(5_000)]
    urls = [f"http://{chance.choice(words)}{'' if i % 20 else 'bets'}{chance.choice(words)}.com/{'-'.join(chance.choices(words, k=4))}/{word(6, 6)}" for i in range(count)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {r.page_id for r in judged_urls(pages, [], ["bets"]).where("verdict = 'block'").collect()}
    junk = {*range(0, count, 20)}
    assert len(blocked & junk) >= 0.98 * len(junk)
    assert len(blocked - junk) <= 0.02 * count


@pytest.mark.parametrize("unlisted", ["casino", "poker", "pills"])
def test_a_kind_of_reject_that_no_term_names_is_found(spark, unlisted):
    """Made-up hosts; all rejects advertise alike, and one kind is missing from the list."""
    chance = random.Random(9)
    name = lambda: "".join(chance.choice(["ri", "ver", "sto", "ne", "lan", "d"]) for _ in range(4))
    terms = ["casino", "poker", "pills"]
    urls = [f"https://{name()}.com/en/{name()}" for _ in range(300)] + [f"https://{terms[i % 3]}-win.com/bonus/{i}" for i in range(60)] + [None, ""]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0]), (1_000, "https://" + "stone" * 20_000)], "page_id long, url string")
    found = judged_urls(pages, [], [term for term in terms if term != unlisted]).collect()
    verdict = {r.page_id: r.verdict for r in found}
    assert len(found) == len(urls) + 2
    assert sum(verdict[i] == "block" for i in range(300)) <= 3
    assert all(verdict[i] == "block" for i in range(300, 360))
    assert verdict[360] == verdict[361] == "allow"
