"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one vector kept of each group.

Cells come from a bounded sample; every vector belongs to its nearest centre's
cell. A vector also visits each other cell whose border is near enough for a
partner to lie behind it, which keeps the links exact. Large cells are split into
blocks, so a hot group never meets in one task, and a task returns counts and a
spanning forest of its links instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.components import connected_components, cut, local_roots
from tidemill.llm.vectors import matrix, sample, usable
from tidemill.session import table_path

#: Fewest vectors of a block, the memory that one may take, and the cosines computed at once.
LEAST_BLOCK, BLOCK_BYTES, STEP = 2048, 16 << 20, 1 << 22


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very small or large components in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of at most ``cells`` groups of unit vectors, by cosine."""
    centres = points[:cells]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def _visits(x: np.ndarray, centres: np.ndarray, home: np.ndarray, cosine: float) -> np.ndarray:
    """Cells where a vector with at least the given cosine to x could be at home: its side of the border is within that angle."""
    near = x @ centres.T
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-300))[home]
    return near - near[np.arange(len(x)), home][:, None] >= -(np.sqrt(1 - cosine**2) + 1e-9) * apart


def links(vectors: DataFrame, cosine: float = 0.95, block: int | None = None, cells: int = 1024, sample_size: int = 20_000) -> DataFrame:
    """Of rows ``id``, ``vector``: partial counts ``n`` of links at or above the cosine, and links to ``root`` that connect the same groups.

    Unless given, ``block`` is as many vectors as the memory of a block allows, as each vector may visit half of all
    blocks. Only where the tasks would then be too few for the cluster are blocks smaller.
    """
    n = vectors.count()
    some = sample(vectors, sample_size)
    if block is None:
        busy = -(-n // (2 * vectors.sparkSession.sparkContext.defaultParallelism))
        block = max(LEAST_BLOCK, min(busy, BLOCK_BYTES // (8 * some.shape[1])))
    centres = spherical_kmeans(unit(some), min(cells, -(-n // block))) if len(some) else np.zeros((1, 1))

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = np.argmax(unit(matrix(batch)) @ centres.T, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(home)], ["cell"])

    sizes = dict(vectors.mapInArrow(at_home, "cell long").groupBy("cell").count().collect())
    blocks = np.array([-(-sizes.get(c, 0) // block) for c in range(len(centres))])
    first, cell_of = np.cumsum(blocks) - blocks, np.repeat(np.arange(len(centres)), blocks)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 50_000 // max(1, len(cell_of)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                x, ids = unit(matrix(part)), part.column("id").to_numpy()
                home = np.argmax(x @ centres.T, axis=1)
                own = first[home] + (ids * 0x9E3779B1 >> 16) % blocks[home]
                other = np.arange(len(cell_of))
                turn = ((own[:, None] + other) % 2 == 0) == (own[:, None] < other)  # of two blocks, one visits the other
                go = _visits(x, centres, home, cosine)[:, cell_of] & turn
                go[np.arange(len(x)), own] = True
                row, to = np.nonzero(go)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to), pa.array(to != own[row]), *(c.take(pa.array(row)) for c in part.columns)], ["block", "visitor", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, step = None, max(1, STEP // block)
        for batch in batches:
            edges = [0, *(np.flatnonzero(np.diff(batch.column("block").to_numpy())) + 1), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                for at in range(a, b, step):
                    part = batch.slice(at, min(step, b - at))
                    key = part.column("block")[0].as_py()
                    if key != now:
                        if now is not None:
                            yield from block_of.result()
                        now, block_of = key, _Block(cosine)
                    yield from block_of.add(part)
        if now is not None:
            yield from block_of.result()

    dealt = vectors.mapInArrow(deal, "block long, visitor boolean, id long, vector array<double>")
    return dealt.repartition("block").sortWithinPartitions("block", "visitor").mapInArrow(compare, "id long, n long, root long")


class _Block:
    """The vectors at home in one block, their links so far, and how those connect them."""

    def __init__(self, cosine: float):
        self.cosine, self.parts, self.ids = cosine, [], None

    def add(self, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        away = part.column("visitor").to_numpy(zero_copy_only=False)
        if not away.all():
            self.parts.append(part.filter(pa.array(~away)))
        if away.any():
            self.close()
            guests = part.filter(pa.array(away))
            yield self.meet(guests.column("id").to_numpy(), unit(matrix(guests)))

    def close(self) -> None:
        if self.ids is not None:
            return
        self.ids = np.concatenate([p.column("id").to_numpy() for p in self.parts]) if self.parts else np.zeros(0, np.int64)
        self.x = np.concatenate([unit(matrix(p)) for p in self.parts]) if self.parts else None
        self.n, self.root, self.parts = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids)), []
        step = max(1, STEP // max(1, len(self.ids)))
        for at in range(0, len(self.ids), step):
            near = self.x[at : at + step] @ self.x.T >= self.cosine
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
            self.n += near.sum(axis=0)
            a, b = np.nonzero(near)
            self.join(len(self.ids), a + at, b)

    def join(self, n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        own = np.arange(len(self.ids))
        root = local_roots(n, np.concatenate([own, a]), np.concatenate([self.root, b])) if len(a) else np.append(self.root, np.arange(len(own), n))
        self.root = root[: len(own)]
        return root

    def meet(self, ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        if not len(self.ids):
            return _links(ids[:0], ids[:0], ids[:0])
        near = x @ self.x.T >= self.cosine
        self.n += near.sum(axis=0)
        a, b = np.nonzero(near)
        root = self.join(len(self.ids) + len(ids), a + len(self.ids), b)[len(self.ids) :]
        some = np.flatnonzero(near.any(axis=1))
        return _links(ids[some], near[some].sum(axis=1), self.ids[root[some]])

    def result(self) -> Iterator[pa.RecordBatch]:
        self.close()
        some = np.flatnonzero(self.n)
        yield _links(self.ids[some], self.n[some], self.ids[self.root[some]])


def _links(ids: np.ndarray, n: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids, n, root)], ["id", "n", "root"])


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Per input row: the id column, ``n_links``, ``component_id`` (the smallest id in reach) and ``kept`` (it is that one).

    Ids are longs and unique. Vectors that are null, zero, of another length
    than most, or hold null or non-finite components link with nothing.
    """
    good = usable(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    found = cut(links(good, cosine))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"))
    joined = rows.join(counts, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_column), F.coalesce("n", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``embeddings`` table's links at a cosine of 0.95 or more, and the vector kept of each group."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "embeddings")))
