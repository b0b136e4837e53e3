"""Merkle manifest of a table: one root digest for all rows, and for every row a witness that leads from it to the root.

Each row is a leaf. The leaves of a source, in order of id, form a tree in
which up to 16 neighbours share a parent, and the sources' roots form one more
tree above. A row can be checked later from its own values, its witness and the
root alone, so a changed, missing or foreign row shows without reading the rest.

Leaves are appended to a tree from left to right. A digest's witness begins as
the open run of siblings that it joins; it grows as later siblings arrive, and
again when the run is full and its own digest joins a run one level up. On Spark
this happens in blocks of 4096 neighbouring leaves. The blocks' roots are then
appended in the same way, in blocks of their own, until each source has one
root. On the way back every block passes the upper part of the witnesses on to its
members. No task holds more than one block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.components import cut
from tidemill.operators.relational import row_index
from tidemill.session import table_path

ARITY, LEVELS = 16, 3
BLOCK = ARITY**LEVELS
#: One step of a witness for each level: the hex digests of the siblings before and after.
WITNESS = "array<struct<before:string,after:string>>"


def digest_of(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, so that no two rows read the same; ``-`` stands for a null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(witness, leaf, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


class Run:
    """Siblings of one parent; ``parent`` and ``place`` lead on to the run that their own digest has joined."""

    __slots__ = ("digests", "parent", "place", "_text")

    def __init__(self) -> None:
        self.digests, self.parent, self.place, self._text = [], None, 0, None

    def around(self, place: int) -> tuple[str, str]:
        if self._text is None:
            self._text = "".join(self.digests)
        return self._text[: 64 * place], self._text[64 * (place + 1) :]


class OpenTree:
    """A tree that grows by appending; each level has one open run."""

    def __init__(self, height: int) -> None:
        self.height, self.open = height, [Run() for _ in range(height + 1)]

    def append(self, digest: str, level: int = 0) -> tuple[Run, int]:
        run = self.open[level]
        run.digests.append(digest)
        place = len(run.digests) - 1
        if len(run.digests) == ARITY:
            self._close(level)
        return run, place

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], Run()
        run.parent, run.place = self.append(sha256("".join(run.digests).encode()).hexdigest(), level + 1)

    def finish(self) -> str:
        """Close what is still open; the root."""
        for level in range(self.height):
            if self.open[level].digests:
                self._close(level)
        return self.open[self.height].digests[0]

    def witness(self, run: Run, place: int) -> Iterator[tuple[str, str]]:
        """The siblings around a digest and around each node above it, up to the root."""
        while run.parent:
            yield run.around(place)
            run, place = run.parent, run.place


def _height(leaves: int) -> int:
    """Levels that a block of a tree with so many leaves adds."""
    return next(h for h in range(LEVELS + 1) if h == LEVELS or ARITY**h >= leaves)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows of one block at a time."""
    held, last = [], None
    for batch in batches:
        keys = list(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist()))
        for key, rows in groupby(range(len(keys)), keys.__getitem__):
            rows = list(rows)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(rows[0], len(rows)))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _dealt(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The root of every block, as a node of the level above."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            n = rows.column("n")[0].as_py()
            tree = OpenTree(_height(n))
            for digest in rows.column("digest").to_pylist():
                tree.append(digest)
            yield pa.RecordBatch.from_pylist(
                [{"tree": rows.column("tree")[0].as_py(), "pos": rows.column("block")[0].as_py(), "n": -(-n // BLOCK), "digest": tree.finish()}], schema)

    schema = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("n", pa.int64()), ("digest", pa.string())])
    return _dealt(nodes.select("tree", _block(), "pos", "n", "digest")).mapInArrow(run, "tree string, pos long, n long, digest string")


def _block() -> Column:
    return F.expr(f"pos div {BLOCK}").alias("block")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of blocks from the leaves up, and the one root of each tree."""
    levels = [nodes]
    while True:
        above = cut(_block_roots(levels[-1]))
        if above.where("n > 1").isEmpty():
            return levels, above
        levels.append(above)


def _descend(levels: list[DataFrame], heads: DataFrame) -> DataFrame:
    """Rows ``tree``, ``pos``, ``digest``, ``carried``, ``witness`` and ``ends`` for the leaves, given those of the trees' roots."""
    for nodes in reversed(levels):
        heads = _pass_on(nodes, heads)
    return heads


def _pass_on(nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """Extend the witness of each block's root to the nodes of the block. The root's row comes first in its block."""
    if "carried" not in nodes.columns:
        nodes = nodes.withColumn("carried", F.lit(None).cast("struct<none:int>"))
    carried = nodes.schema["carried"].dataType.simpleString()
    above = heads.select("tree", F.col("pos").alias("block"), F.lit(-1).cast("long").alias("pos"), F.lit(0).cast("long").alias("n"),
                         F.lit(None).cast("string").alias("digest"), F.lit(None).cast(carried).alias("carried"), "witness", "ends")
    below = nodes.select("tree", _block(), "pos", "n", "digest", "carried", F.lit(None).cast(WITNESS).alias("witness"),
                         F.lit(None).cast("array<string>").alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            upper = [(s["before"], s["after"]) for s in rows.column("witness")[0].as_py()]
            ends = rows.column("ends")[0].as_py()
            rows = rows.slice(1).combine_chunks()
            tree = OpenTree(_height(rows.column("n")[0].as_py()))
            places = [tree.append(digest) for digest in rows.column("digest").to_pylist()]
            tree.finish()
            steps, edges = [], [0]
            for place in places:
                steps += tree.witness(*place)
                steps += upper
                edges.append(len(steps))
            parts = [pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)]
            witness = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(parts, ["before", "after"]))
            kept = [rows.column(c) for c in ("tree", "pos", "digest", "carried")]
            done = pa.table([*kept, witness, pa.array([ends] * len(rows), pa.list_(pa.string()))], ["tree", "pos", "digest", "carried", "witness", "ends"])
            yield from done.to_batches()

    return _dealt(above.unionByName(below)).mapInArrow(
        run, f"tree string, pos long, digest string, carried {carried}, witness {WITNESS}, ends array<string>")


def manifest(
    rows: DataFrame, columns: Sequence[str], source_column: str = "source", id_column: str = "doc_id", carry: Sequence[str] = (),
) -> DataFrame:
    """One row per input row: the ``carry`` columns, ``leaf``, ``subroot`` (its source's root), ``root`` and ``witness``.

    ``columns`` are the values that a leaf stands for, in that order. Sources are
    ordered bytewise, a null one first, and count as one source. Rows are
    ordered by id, null ids first; rows that share an id are ordered by their digests,
    so any order of the input gives the same root. An empty table has no rows and no root.
    """
    carried = F.struct(*(F.col(c) for c in carry)) if carry else F.lit(None).cast("struct<none:int>")
    leaves = rows.select(
        F.col(source_column).cast("string").alias("tree"), F.col(id_column).alias("id"), digest_of(columns).alias("digest"), carried.alias("carried"))
    order = [F.col("id").asc_nulls_first(), F.col("digest")]
    leaves, subroots = _climb(row_index(leaves, order, ["tree"], "pos", "n"))

    one = F.lit(None).cast("string").alias("tree")
    named = row_index(subroots.select(one, "digest", F.struct(F.col("tree").alias("source")).alias("carried")), [F.col("carried.source").asc_nulls_first()],
                      ["tree"], "pos", "n")
    sources, root = _climb(named)
    tops = _descend(sources, root.select("tree", "pos", F.array().cast(WITNESS).alias("witness"), F.array("digest").alias("ends")))
    heads = tops.select(F.col("carried.source").alias("tree"), F.lit(0).cast("long").alias("pos"), "witness",
                        F.concat(F.array("digest"), F.col("ends")).alias("ends"))
    return _descend(leaves, heads).select(
        *(F.col("carried")[c].alias(c) for c in carry), F.col("digest").alias("leaf"), F.col("ends")[0].alias("subroot"),
        F.col("ends")[1].alias("root"), "witness")


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the manifest of the ``documents`` table against a copy in which a fifth of the texts were put in lower case.

    Per document: its digests, that of its witness, and the root that the copy's row leads to.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    copied = docs.withColumn("copy_leaf", digest_of([*columns, changed]))
    done = manifest(copied, [*columns, "text"], carry=["doc_id", "copy_leaf"])
    siblings = F.concat_ws("", F.transform("witness", lambda s: F.concat(s["before"], s["after"])))
    folded = done.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("copy_leaf"), F.col("witness")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
