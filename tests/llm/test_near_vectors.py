from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from dwellstat.llm import near_vectors as module
from dwellstat.llm.near_vectors import near_vectors
from tests.llm.test_near_copies import joined


def clustered(seed, size):
    """Groups of vectors around common centres, at distances on both sides of the limit, and lone vectors."""
    chance = np.random.default_rng(seed)
    parts = [chance.normal(size=size) + chance.normal(size=(count, size)) * chance.uniform(0.05, 0.4, (count, 1)) for count in (120, 40, 7, 2)]
    return np.concatenate([*parts, chance.normal(size=(150, size))]) * chance.uniform(0.1, 50, (319, 1))


def brute_force(vectors, limit):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= limit
    np.fill_diagonal(near, False)
    groups = joined(range(len(vectors)), [(int(a), int(b)) for a, b in np.argwhere(near) if a < b])
    return {at: (int(near[at].sum()), groups[at]) for at in range(len(vectors))}


@pytest.mark.parametrize("size, tile, block", [(64, 2048, 2**23), (40, 32, 5000), (5, 16, 500)])
def test_groups_match_brute_force(spark, monkeypatch, size, tile, block):
    monkeypatch.setattr(module, "BLOCK_NUMBERS", block)
    vectors = clustered(size, size)
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    result = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)).collect()
    expected = brute_force(vectors, 0.9)
    assert len(result) == len(rows) and any(links > 20 for links, _ in expected.values())
    assert {r.vec_id: (r.n_links, r.component_id) for r in result} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in result)
    axes = module._principal_axes(spark.createDataFrame([(size, 1, rows[0][1])], "size int, row int, vector array<double>"), 9)[size]
    monkeypatch.setattr(module, "TILE", tile)
    assert sum(len(left) for left, _ in module._close_pairs(*2 * [block_of(vectors, axes)], 0.9, True)) == sum(n for n, _ in expected.values()) / 2


def block_of(vectors, axes):
    return module._Block(pa.table({"vector": vectors.tolist()}), axes)


def test_odd_vectors(spark):
    nan, big = float("nan"), 1e300
    rows = [(1, [1.0, 0.0], "x"), (2, [5.0, 0.1], "x"), (2, [5.0, 0.1], "x"), (3, None, "x"), (4, [0.0, 0.0], "x"), (5, [nan, 1.0], "x"),
            (6, [1.0, None], "x"), (7, [], "x"), (8, [1.0, 0.0, 0.0], "x"), (None, [1.0, 0.0], "x"), (9, [big, 0.0], "x"), (10, [float("inf"), 0.0], "x")]
    odd = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string")
    result = near_vectors(odd).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in result if r.n_links) == [
        (1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (9, 3, 1, False)]
    assert len(result) == len(rows) and all(r.kept and r.component_id == r.vec_id for r in result if not r.n_links)
    assert near_vectors(odd.limit(0)).count() == 0
