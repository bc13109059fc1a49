"""The stages one after the other on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path):
    chance = random.Random(6)
    prose = lambda n: " ".join(chance.choice(["ri", "sto", "li", "wa", "no", "te"]) + chance.choice(["ver", "ne", "ght", "ter"]) + str(chance.randrange(90)) for _ in range(n))
    question = prose(20)
    good = [prose(60) for _ in range(150)]
    bad = [" | ".join(prose(60).split()).upper() for _ in range(50)]
    texts = good + bad
    texts[3] = texts[2] + " end"
    texts[4] = texts[4] + "\n" + question
    for i in range(20, 40):
        texts[i] += "\nAll rights reserved."
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(300, None, None, None, None), (None, good[5] + " x", "en", "s", 1), (7, texts[7], "en", "s", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(200) if i % 2], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert len({*range(150)} - {*kept[0]}) <= 3 and len({*range(150, 200)} & {*kept[0]}) <= 3
    assert sum("reserved" in (t or "") for t in kept[1].values()) == 1
    assert kept[1].keys() - kept[2].keys() == {3}
    assert kept[2].keys() - kept[3].keys() == {4}
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == sorted((str(i), t or "") for i, t in kept[3].items())

    rows = [(7, good[0], "en", "s", 1), (7, good[1], "en", "t", 1), (7, good[1], "en", "u", 1), (8, good[1] + " x", "en", "s", 1), (9, None, "en", "s", 1), (-3, good[0], "", "", 0)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, schema), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(-3, good[0]), (7, good[1]), (9, "")])
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path))
        assert empty.count() == 0
