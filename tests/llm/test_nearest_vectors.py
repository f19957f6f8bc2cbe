"""Neighbours found by the forest against a comparison with all vectors. All vectors are made up."""

import math

import numpy as np
import pytest

from rollcall.llm import nearest_vectors as nv

SCHEMA = "vec_id bigint, embedding array<float>, score string, leaf int"


def all_neighbours(rows: list[tuple], queries: list[int], k: int = 10) -> dict[int, list[tuple[float, int]]]:
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    found = {}
    for q in queries:
        apart = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(1))
        near = sorted((d, i) for d, i in zip(apart.tolist(), ids.tolist()) if i != q)
        found[q] = near[:k]
    return found


def searched(spark, rows: list[tuple]) -> dict[int, list[tuple[float, int]]]:
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    found: dict = {}
    for r in nv.nearest_neighbours(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("groups", [1, 40])
def test_recall(spark, groups, monkeypatch):
    """Half of the vectors of one case are copies of a single one; leaves are small, so most are not visited."""
    monkeypatch.setattr(nv, "VECTORS_PER_LEAF", 64)
    monkeypatch.setattr(nv, "VECTORS_PER_PART", 50)
    draw = np.random.default_rng(groups)
    vectors = draw.normal(size=(groups, 16))[draw.integers(groups, size=3000)] * 3 + draw.normal(size=(3000, 16))
    if groups > 1:
        vectors[draw.random(3000) < 0.5] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    true, found = all_neighbours(rows, range(0, 3000, 10)), searched(spark, rows)
    assert found.keys() == true.keys() and all(len(v) == 10 for v in found.values())
    hits = sum(len({i for _, i in true[q]} & {i for _, i in found[q]}) for q in true)
    assert hits >= 0.9 * 10 * len(true)
    exact = {q: dict((i, d) for d, i in all_neighbours(rows, [q], 3000)[q]) for q in list(true)[:20]}
    assert all(math.isclose(exact[q][i], d, rel_tol=1e-12, abs_tol=1e-12) for q in exact for d, i in found[q])
    assert all(found[q] == sorted(found[q]) for q in found)


def test_odd_rows(spark):
    """Few vectors are all compared, so the result is exact; odd ones take no part."""
    rows = [(i, [float(i % 7), 1.0]) for i in range(45)]
    odd = [(100, None), (110, [0.0, 0.0]), (120, [1.0, None]), (130, [math.nan, 1.0]), (140, [math.inf, 1.0]), (150, [1.0]), (160, []), (None, [1.0, 1.0])]
    assert searched(spark, [*rows, *odd, *rows[:12]]) == all_neighbours(rows, range(0, 45, 10))
    assert searched(spark, rows[:3]) == all_neighbours(rows[:3], [0])
    assert searched(spark, odd[:3]) == {} and searched(spark, []) == {}
