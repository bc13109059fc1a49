"""Codes paired across releases, and names linked to geography codes."""

from __future__ import annotations

import re
from collections import Counter

from compare import duckdb_rows
from dwellstat import schemas
from dwellstat.plans import jobs
from dwellstat.plans.linking import code_crosswalk, link_history_to_geoids, similar_texts
from dwellstat.plans.quality import GEOGRAPHY_NAME_COLLISIONS_SQL


def pairs_one_by_one(new, old):
    """Takes the best pair left, over and over; ``new`` and ``old`` map codes to labels."""
    words = {label: {*re.findall(r"[^\W_]+", label.lower())} for label in [*new.values(), *old.values()]}
    seen = Counter(word for label in [*new.values(), *old.values()] for word in words[label])

    def weight(found):
        return sum(1 / seen[word] for word in found)

    scored = sorted((-round(weight(words[a] & words[b]) / weight(words[a] | words[b]), 6), one != other, one, other)
                    for one, a in new.items() for other, b in old.items() if words[a] & words[b])
    partner = {}
    for score, _, one, other in scored:
        if -score >= 0.5 and one not in partner and other not in {found for found, _ in partner.values()}:
            partner[one] = other, -score
    return partner


def test_crosswalk_matches_brute_force(spark, base_dir):
    tables = {}
    for vintage, code, label in duckdb_rows("SELECT DISTINCT vintage, variable, label FROM variable_labels", base_dir)[1]:
        tables.setdefault(code.split("_")[0], {}).setdefault(vintage, {})[code] = label
    found = {(r.vintage, r.variable): r for r in jobs.code_crosswalk(spark, base_dir).collect()}
    assert len(found) == sum(len(codes) for table in tables.values() for codes in [table[v] for v in sorted(table)[1:]])
    assert any(r.changed for r in found.values())
    for table in ("S1811", "B25106"):
        releases = sorted(tables[table])
        for before, release in zip(releases, releases[1:]):
            new, old = tables[table][release], tables[table][before]
            partner = pairs_one_by_one(new, old)
            for code, label in new.items():
                other, score = partner.get(code, (None, None))
                r = found[release, code]
                assert (r.label, r.prev_vintage, r.prev_variable, r.prev_label, r.similarity) == (label, before, other, old.get(other), score)
                assert r.changed == ((other, old.get(other)) != (code, label))


def test_crosswalk_by_hand(spark):
    labels = [(2020, "T_1", "All!!Homes"), (2020, "T_2", "All!!Boats"), (2022, "T_1", "All!!Boats"), (2022, "T_2", "All!!Homes:"), (2022, "T_3", "Caves"), (2022, "U_1", "All")]
    found = code_crosswalk(spark.createDataFrame([(v, "p", c, t, None) for v, c, t in labels], schemas.LABELS)).collect()
    assert {(r.vintage, r.variable, r.prev_vintage, r.prev_variable, r.prev_label, r.similarity, r.changed) for r in found} == {
        (2022, "T_1", 2020, "T_2", "All!!Boats", 1.0, True), (2022, "T_2", 2020, "T_1", "All!!Homes", 1.0, True), (2022, "T_3", 2020, None, None, None, True)}


def pieces(text):
    return {text[at:at + 3] for at in range(max(1, len(text) - 2))}


def test_similar_texts_lose_no_pair(spark):
    words = ["marlow", "marlow, bk", "marlo, bk", "carrow county, bk", "carow county, bk", "ab", "a", "ab c", "", "quenby, nr", "qenby, nr", "quenby", "aaaaaaaa", "aaa"]
    for limit in (0.3, 0.6, 1.0):
        expected = {(a, b, len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b))) for a in words for b in words}
        found = similar_texts(spark.createDataFrame([(w,) for w in words], "name string"), spark.createDataFrame([(w,) for w in words], "candidate string"), limit)
        assert {tuple(r) for r in found.collect()} == {x for x in expected if x[2] >= limit}


def test_names_find_their_codes(spark, base_dir):
    shared = {r[0]: r[2] for r in duckdb_rows(GEOGRAPHY_NAME_COLLISIONS_SQL, base_dir)[1]}
    found = {r.Geography: r for r in jobs.link_history_to_geoids(spark, base_dir).collect()}
    assert found and all(found[name].geoids == codes and found[name].similarity == 1 for name, codes in shared.items() if name in found)
    _, rows = duckdb_rows("SELECT Geography FROM hist_home_value UNION SELECT Geography FROM hist_tenure_burden", base_dir)
    assert {name for name, in rows} <= {*found}


def test_misspelt_names_by_hand(spark):
    facts = [(code, name, "V_1", 1.0, 1.0, 2023, "V", level, "01", None, 1, None) for code, name, level in [
        ("0100001", "Marlow city, Bellmark", "place"), ("0100002", "Marlow town, Bellmark ", "place"), ("01001", "Carrow County, Bellmark", "county"), ("01001000100", "Tract, Bellmark", "tract")]]
    names = spark.createDataFrame([("Marlow, BK",), (" MARLOW,  BK",), ("Carow County, BK",), ("Tract, BK",)], "Geography string")
    found = link_history_to_geoids(names, spark.createDataFrame(facts, schemas.FACTS), spark.createDataFrame([("01", "Bellmark", "BK")], schemas.STATES)).collect()
    assert {(r.Geography, r.similarity and round(r.similarity, 3), tuple(r.geoids)) for r in found} == {
        ("Marlow, BK", 1.0, ("0100001", "0100002")), (" MARLOW,  BK", 1.0, ("0100001", "0100002")), ("Carow County, BK", 0.812, ("01001",)), ("Tract, BK", None, ())}


def test_pairs_of_similar_texts_are_never_gathered(spark, capsys):
    texts = spark.range(3).selectExpr("concat('Marlow ', id) as name")
    capsys.readouterr()
    similar_texts(texts, texts.toDF("candidate"), 0.6).explain()
    from_join_up = capsys.readouterr().out.split("Join")[0]
    assert "Aggregate" not in from_join_up
