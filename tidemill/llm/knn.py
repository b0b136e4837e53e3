"""Exact top-k search by inner product, as a Voronoi join of queries with all vectors.

With one more component that fills every vector up to the largest length,
the largest inner products with a query are the nearest neighbours. Pivots split
both sides into cells. A cell's summary (how many vectors, how far out)
bounds the distance within which each query cell surely finds k partners, and a
vector is sent only to the query groups whose bound it could meet. Each group
is solved by itself in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.vectors import matrix, sample, usable
from tidemill.session import table_path


def _distances(x: np.ndarray, length: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from vectors, with ``length`` as last component, to the pivots."""
    x = np.column_stack([x, length])
    square = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def reach(query_radius: np.ndarray, counts: np.ndarray, radius: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """For each query cell: a distance within which every query in it has k vectors; infinite if there are fewer."""
    apart = np.sqrt(np.maximum(((pivots[:, None] - pivots) ** 2).sum(axis=2), 0))
    far = np.where(counts > 0, query_radius[:, None] + apart + radius, np.inf)
    order = np.argsort(far, axis=1)
    enough = np.cumsum(counts[order], axis=1) >= k
    at = np.where(enough.any(axis=1), enough.argmax(axis=1), far.shape[1] - 1)
    bound = far[np.arange(len(far)), order[np.arange(len(far)), at]]
    return np.where(enough.any(axis=1), bound, np.inf)


def gather(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first group of every cell and how many groups it takes: small cells share a group of at most ``size`` queries, larger ones are split."""
    group, parts = np.zeros(len(counts), np.int64), -(-counts // size)
    groups, shared, room = 0, 0, 0
    for c in np.flatnonzero(counts):
        if parts[c] > 1:
            group[c], groups = groups, groups + parts[c]
            continue
        if counts[c] > room:
            shared, groups, room = groups, groups + 1, size
        group[c], room = shared, room - counts[c]
    return group, parts


def top_scores(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exact: in floating point only where no sum can leave its integers."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def search(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 64, group_size: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for every query: ``query_id``, ``rank``, ``id``, ``score``.

    ``vectors`` holds ``id`` (long, unique) and ``vector`` (whole numbers as doubles); ``is_query`` marks the
    queries among them. A query is no partner of its own; ties go to the smaller id.
    """
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 0.0
    some = sample(vectors, pivots)
    fill = lambda x: np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
    centres = np.column_stack([some, fill(some)]) if len(some) else np.zeros((1, 1))
    slack = 1e-6 * (1 + longest**0.5)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, query = matrix(batch), batch.column("query").to_numpy(zero_copy_only=False)
            for side in (False, True):
                mine = x[query] if side else x
                if len(mine):
                    far = _distances(mine, np.zeros(len(mine)) if side else fill(mine), centres)
                    cell = far.argmin(axis=1)
                    names, n = np.unique(cell, return_counts=True)
                    most = [far[cell == c, c].max() for c in names]
                    yield pa.RecordBatch.from_arrays([pa.array([side] * len(n)), pa.array(names), pa.array(n), pa.array(most)], ["query", "cell", "n", "radius"])

    marked = vectors.withColumn("query", F.coalesce(is_query, F.lit(False)))
    summary = marked.mapInArrow(summarise, "query boolean, cell long, n long, radius double")
    counts, radius = np.zeros((2, len(centres)), np.int64), np.zeros((2, len(centres)))
    for side, cell, n, far in summary.groupBy("query", "cell").agg(F.sum("n"), F.max("radius")).collect():
        counts[int(side), cell], radius[int(side), cell] = n, far
    within = reach(radius[1], counts[0], radius[0], centres, k + 1) + radius[1] + slack

    group, parts = gather(counts[1], group_size)
    groups = max(1, int((group + parts).max()))
    spread = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // groups)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids, query = matrix(batch), batch.column("id").to_numpy(), batch.column("query").to_numpy(zero_copy_only=False)
            far = _distances(x, fill(x), centres)
            needed = np.zeros((len(x), groups), bool)
            for c in np.flatnonzero(counts[1]):
                needed[:, group[c] : group[c] + parts[c]] |= (far[:, c] <= within[c])[:, None]
            row, to = np.nonzero(needed)
            asks = np.flatnonzero(query)
            cell = _distances(x[asks], np.zeros(len(asks)), centres).argmin(axis=1)
            own = group[cell] + ids[asks] // 100 % parts[cell]
            slots = np.concatenate([to * spread + ids[row] % spread, (own[:, None] * spread + np.arange(spread)).ravel()])
            rows = np.concatenate([row, np.repeat(asks, spread)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array(np.arange(len(rows)) >= len(row)), *(batch.column(c).take(pa.array(rows)) for c in ("id", "vector"))],
                ["slot", "asks", "id", "vector"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, asked, best = None, [], {}
        for batch in batches:
            edges = [0, *(np.flatnonzero(np.diff(batch.column("slot").to_numpy())) + 1), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if part.column("slot")[0].as_py() != now:
                    yield _answers(best)
                    now, asked, best = part.column("slot")[0].as_py(), [], {}
                asks = part.column("asks").to_numpy(zero_copy_only=False)
                x, ids = matrix(part).astype(np.int64), part.column("id").to_numpy()
                if asks.any():
                    asked.append((ids[asks], x[asks]))
                x, ids = x[~asks], ids[~asks]
                for query_ids, queries in asked if len(ids) else ():
                    for q, scores in zip(query_ids.tolist(), products(queries, x)):
                        other = ids != q
                        old = best.get(q, (np.zeros(0, np.int64),) * 2)
                        score, partner = np.append(old[0], scores[other]), np.append(old[1], ids[other])
                        top = top_scores(score, partner, k)
                        best[q] = score[top], partner[top]
        yield _answers(best)

    dealt = marked.mapInArrow(deal, "slot long, asks boolean, id long, vector array<double>")
    found = dealt.repartition("slot").sortWithinPartitions("slot", F.desc("asks")).mapInArrow(solve, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _answers(best: dict) -> pa.RecordBatch:
    query = np.repeat(np.array(list(best), np.int64), [len(s) for s, _ in best.values()])
    score, partner = (np.concatenate([np.zeros(0, np.int64), *(b[k] for b in best.values())]) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(partner), pa.array(score)], ["query_id", "id", "score"])


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth vector of ``embeddings``: its 10 highest inner products, in steps of 1/1024 a component."""
    rows = usable(spark.read.parquet(table_path(source_dir, "embeddings")), "vec_id", "embedding")
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")))
    return search(whole, F.col("id") % 100 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
