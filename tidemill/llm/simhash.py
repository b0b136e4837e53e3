"""SimHash near-duplicates: fingerprints of word shingles, linked through BK-trees.

Fingerprints that differ in at most ``radius`` bits agree in at least one of
``radius + 1`` bands, so all fingerprints with one band in common form a shard
with a tree of its own. In a tree, a child's key is its Hamming distance to its
parent, and by the triangle inequality a search follows only keys within the
radius of its own distance. Shards reach their tasks by a shuffle, as their
number grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.components import connected_components, cut, local_roots
from tidemill.llm.texts import slices, text_bytes
from tidemill.session import table_path

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprints_of(texts: list[bytes], shingle: int = 3) -> np.ndarray:
    """64-bit majority fingerprints; a text without words has 0."""
    hashed, counts = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.lower().split()
        if 0 < len(words) < shingle:
            words = [b" ".join(words)]
            runs = words
        else:
            runs = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
        codes = [digest(run, 42) for run in runs]
        hashed += codes
        counts.append(len(codes))
    codes = np.array(hashed, ">u8").view(np.uint8).reshape(-1, 8)
    base = np.repeat(np.arange(len(texts)) * 256, counts)
    ones = np.stack([np.bincount(base + codes[:, k], minlength=256 * len(texts)).reshape(-1, 256) @ _BITS for k in range(8)], 1)
    major = 2 * ones.reshape(len(texts), 64) > np.array(counts)[:, None]
    return np.packbits(major, axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """One row per input row: the id column and ``fingerprint`` (long; the 64 bits as they are). Null texts count as empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=1 << 20):
            found = fingerprints_of(text_bytes(part), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found)], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long").toDF(id_column, "fingerprint")


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class Forest:
    """BK-trees over many shards at once. ``codes`` and their ``shards`` lie in shard order."""

    def __init__(self, codes: np.ndarray, shards: np.ndarray):
        self.codes = codes
        first = np.concatenate([[True], shards[1:] != shards[:-1]])
        self.roots = dict(zip(shards[first].tolist(), np.flatnonzero(first).tolist()))
        parent = np.flatnonzero(first)[np.cumsum(first) - 1]
        left = np.flatnonzero(~first)
        edges = []
        while len(left):  # one level of all trees a turn: of the codes at one distance from a node, the first becomes its child
            slot = parent[left] * 65 + distances(codes[left], codes[parent[left]])
            order = np.argsort(slot, kind="stable")
            slot, left = slot[order], left[order]
            new = np.concatenate([[True], slot[1:] != slot[:-1]])
            child = left[new]
            edges.append((slot[new], child))
            parent[left] = child[np.cumsum(new) - 1]
            left = left[~new]
        slots, children = (np.concatenate(x) if edges else np.zeros(0, np.int64) for x in (zip(*edges) if edges else ((), ())))
        order = np.argsort(slots)
        self.slots, self.children = slots[order], children[order]

    def search(self, codes: np.ndarray, roots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, node) within the radius, from each query's root on."""
        query, node, found = np.arange(len(codes)), roots, []
        while len(query):
            far = distances(codes[query], self.codes[node]).astype(np.int64)
            near = far <= radius
            found.append((query[near], node[near]))
            low = np.searchsorted(self.slots, node * 65 + np.maximum(far - radius, 1))
            high = np.searchsorted(self.slots, node * 65 + np.minimum(far + radius, 64), side="right")
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            query, node = np.repeat(query, n), self.children[at]
        return np.concatenate([q for q, _ in found]), np.concatenate([x for _, x in found])


def _linked(codes: np.ndarray, shards: np.ndarray, grown: np.ndarray, radius: int, step: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of a shard within the radius of one another; ``grown`` marks those in the shard's tree."""
    trees = np.flatnonzero(grown)
    forest = Forest(codes[trees], shards[trees])
    roots = np.array([forest.roots.get(s, -1) for s in shards.tolist()], np.int64)
    group = np.arange(len(codes))
    for first in range(0, len(codes), step):
        mine = np.arange(first, min(first + step, len(codes)))
        mine = mine[roots[mine] >= 0]
        if len(mine):
            query, node = forest.search(codes[mine], roots[mine], radius)
            group = np.minimum(group, local_roots(len(codes), np.concatenate([np.arange(len(codes)), mine[query]]), np.concatenate([group, trees[node]])))
    other = np.flatnonzero(group != np.arange(len(codes)))
    return codes[other], codes[group[other]]


def links(codes: DataFrame, radius: int = 3, tree_size: int = 2000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within the radius, not one for every pair.

    A shard with more than ``tree_size`` codes is dealt over several trees,
    each searched by all of the shard's codes.
    """
    bands = radius + 1
    width = 64 // bands
    mask = F.lit((1 << width) - 1)
    band = F.explode(F.array(*(
        F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(mask).alias("key"))
        for k in range(bands))))
    rows = codes.select("fingerprint").distinct().select("fingerprint", band.alias("x")).select("fingerprint", "x.*")
    large = rows.groupBy("band", "key").count().where(F.col("count") > tree_size)
    dealt = (
        rows.join(large, ["band", "key"], "left")
        .withColumn("trees", F.coalesce(F.ceil(F.col("count") / tree_size), F.lit(1)))
        .withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
        .select(
            F.xxhash64("band", "key", "tree").alias("shard"), "fingerprint",
            (F.pmod(F.xxhash64("fingerprint"), "trees") == F.col("tree")).alias("grown"))
        .repartition("shard").sortWithinPartitions("shard", "fingerprint")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            table = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)] if batch is None else [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            if rest is not None:
                table = [np.concatenate(x) for x in zip(rest, table)]
            shards = table[0]
            done = len(shards) if batch is None else int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
            rest = [x[done:] for x in table]
            if done:
                a, b = _linked(table[1][:done].view(np.uint64), shards[:done], table[2][:done], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per input row: the id column, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id in reach through links.

    Texts that are null, empty or without words share fingerprint 0 and link
    like any other. Rows with a null id take part, but name no component
    unless all of its ids are null.
    """
    codes = cut(fingerprint(docs, id_column, text_column, shingle).toDF("id", "fingerprint"))
    distinct = codes.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(links(distinct, radius)).toDF("fingerprint", "component")
    joined = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("fingerprint", "component_id")
    return codes.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table's fingerprints of 3-word shingles and components at 3 bits or fewer."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))
