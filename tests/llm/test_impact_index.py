"""Exact search against brute force."""

import math

import numpy as np
import pytest

from wordtally.llm import impact_index
from wordtally.llm.impact_index import ImpactIndex, nearest_vectors, top_inner_products


def brute_force(rows, asked, k):
    """Rows are (id, vector); every row but the query's own is a candidate."""
    rows = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows]
    out = []
    for at in asked:
        scores = sorted((-sum(a * b for a, b in zip(rows[at][1], v)), i) for j, (i, v) in enumerate(rows) if j != at)
        out += [(rows[at][0], rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0, 40.0])
def test_members_hold_the_best_of_each_query(spread):
    random = np.random.default_rng(1)
    vectors = np.floor(64 * random.normal(0, spread, (3000, 16)) * random.pareto(2, (3000, 1)))
    queries, own = vectors[:50], np.arange(3000) == np.arange(50)[:, None]
    scores = np.where(own, -np.inf, queries @ vectors.T)
    for row, (members, exact) in enumerate(ImpactIndex(vectors).search(queries, own, 10)):
        least = np.sort(scores[row])[-10]
        assert set(np.flatnonzero(scores[row] >= least)) <= set(members)
        assert (exact == scores[row][members]).all()


def test_blocks_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(impact_index, "BLOCK_ROWS", 40)
    monkeypatch.setattr(impact_index, "QUERY_ROWS", 3)
    random = np.random.default_rng(2)
    rows = [(i, random.normal(0, 0.2, 5).round(1).tolist()) for i in range(150)] + [(200, [0.0] * 5), (7, [0.1] * 5), (201, [1.0])]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")]), (None, [1.0] * 5)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, rank int")
    found = top_inner_products(df, df.where("vec_id % 20 = 0"), k=6)
    want = brute_force(rows, [j for j, (i, _) in enumerate(rows) if i % 20 == 0], 6)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()) == want
    assert top_inner_products(df.limit(0), df.limit(0)).count() == 0
    assert top_inner_products(df.where("vec_id = 20"), df.where("vec_id = 20")).count() == 0


def test_stored_vectors(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = nearest_vectors(spark, folder).collect()
    want = brute_force(rows, [j for j, (i, _) in enumerate(rows) if i % 20 == 0], 20)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == want
