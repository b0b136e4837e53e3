"""Vector operators against brute force, with odd vectors among those made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemill.llm import embeddings, knn
from tidemill.llm.vectors import usable

SCHEMA = "vec_id long, embedding array<float>, n long, cell string"


@pytest.fixture(scope="module")
def made() -> tuple[np.ndarray, list]:
    draw = np.random.default_rng(5)
    x = draw.normal(size=(700, 12)).astype(np.float32)
    x[500:] = x[3] + 0.25 * draw.normal(size=(200, 12))  # a hot group of near copies
    x[100:120] = x[7]
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [None, *[1.0] * 11]), (904, [float("nan")] * 12), (905, [1.0, 2.0])]
    return x, [(k, v.tolist()) for k, v in enumerate(x)] + odd


def test_links_and_components_equal_brute_force(spark, made):
    x, rows = made
    vectors = spark.createDataFrame([(*r, 1, "c") for r in rows], SCHEMA).repartition(4)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    for _ in range(50):
        group = np.minimum(group, np.where(near, group, len(x)).min(axis=1))
    expected = {k: (int(near[k].sum()), int(group[k])) for k in range(len(x))} | {k: (0, k) for k in range(900, 906)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(vectors).collect()}
    assert got == expected
    good = usable(vectors, "vec_id", "embedding").where(F.exists("vector", lambda v: v != 0))
    counts = {r.id: r.n for r in embeddings.links(good, block=64).groupBy("id").agg(F.sum("n").alias("n")).collect()}
    assert counts == {k: n for k, (n, _) in expected.items() if n}  # many small cells and blocks give the same links
    assert embeddings.near_duplicates(vectors.limit(0)).count() == 0


def test_top_k_equals_brute_force_with_ties(spark, made):
    x, rows = made
    whole = np.floor(x.astype(float) * 4).astype(int)
    vectors = usable(spark.createDataFrame([(*r, 1, "c") for r in rows], SCHEMA), "vec_id", "embedding")
    vectors = vectors.withColumn("vector", F.transform("vector", lambda v: F.floor(v * 4).cast("double"))).where("id < 900")
    for options in ({}, {"group_size": 8}):
        got = {(r.query_id, r.rank): (r.id, r.score) for r in knn.search(vectors, F.col("id") % 10 == 0, k=5, **options).collect()}
        for q in range(0, len(x), 10):
            score = whole @ whole[q]
            best = [k for k in np.lexsort((np.arange(len(x)), -score)).tolist() if k != q][:5]
            assert [got[q, n + 1] for n in range(5)] == [(k, score[k]) for k in best]
    assert knn.search(vectors.where("id in (0, 1)"), F.col("id") == 0).count() == 1
    assert knn.search(vectors.limit(0), F.col("id") == 0).count() == 0


def test_small_cells_share_a_group_and_large_ones_are_split():
    counts = np.array([8] * 64)
    group, parts = knn.gather(counts, 1024)
    assert set(group) == {0} and set(parts) == {1}
    counts = np.array([3, 0, 25, 4, 4, 10, 1])
    group, parts = knn.gather(counts, 10)
    held = {}
    for c in np.flatnonzero(counts):
        for g in range(group[c], group[c] + parts[c]):
            held.setdefault(g, []).append(int(c))
    assert sorted(held) == list(range(len(held))) and parts[2] == 3
    assert all(len(cells) == 1 or sum(counts[cells]) <= 10 for cells in held.values()) and [0, 3] in held.values()
