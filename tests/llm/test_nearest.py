"""Top-k search against brute force on made-up vectors with many ties."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewire.llm import nearest
from tidewire.llm.nearest import top_k

SCHEMA = "vec_id long, vector array<bigint>, score string"


def vectors(n: int) -> list[tuple]:
    rng = random.Random(4)
    centers = [[rng.randint(-500, 500) for _ in range(6)] for _ in range(5)]
    rows = [(k, [x + rng.randint(-9, 9) for x in rng.choice(centers)], "clash") for k in range(n)]
    same = rows[3][1]
    return rows + [(n + k, same, "clash") for k in range(40)] + [(None, same, ""), (n + 50, None, ""), (n + 51, [1, 2], ""), (0, rows[0][1], "")]


@pytest.mark.parametrize("blocks", [(4096, 16_384), (3, 50)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", blocks[1])
    monkeypatch.setattr(nearest, "FIRST_LOOK", 16)
    rows = vectors(400)
    known = [(i, v) for i, v, _ in rows if i is not None and v is not None]
    wanted = []
    for q, own in dict(known).items():
        if q % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in known if i != q and len(v) == len(own))
            wanted += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scored[:10])]
    found = top_k(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_pivots_rule_candidates_out():
    rng = np.random.default_rng(5)
    centers = rng.integers(-500, 500, (40, 8))
    found = centers[rng.integers(0, 40, 5000)] + rng.integers(-9, 10, (5000, 8))
    pivots = found[:64].astype(float)
    reach = np.stack([nearest._distances(v, pivots) for v in found])
    query = found[100]
    gaps, true = nearest._gaps(reach, nearest._distances(query, pivots)), np.sqrt(((found - query) ** 2).sum(axis=1))
    assert (gaps <= true).all()
    squares = (found.astype(float) ** 2).sum(axis=1)
    bound, scores = (squares + squares[100] - gaps**2) / 2, found @ query
    assert (bound >= np.sort(scores)[-10]).mean() < 0.5


def test_few_candidates_and_empty_table(spark):
    few = spark.createDataFrame([(0, [1], ""), (1, [5], ""), (2, [7], "")], SCHEMA)
    assert sorted(map(tuple, top_k(few, "vec_id = 0").collect())) == [(0, 1, 2, 7), (0, 2, 1, 5)]
    assert top_k(spark.createDataFrame([], SCHEMA), "true").collect() == []
