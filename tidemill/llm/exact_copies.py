"""Groups documents whose texts are equal byte for byte, and names the one that stays.

Texts are dealt out by length and content hash. In each partition they go into
a compressed radix trie, in which a chain of bytes without a fork is one node.
A text ends in a node that keeps the id of its group's owner and counts its
rows, so texts are equal only if all their bytes are. Each task first merges its
own rows in such a trie, and a text with very many copies is sent once a task.

A trie that outgrows its memory writes its largest subtree to a temporary file
of the task, sorted, and goes on without it. In the end the files are merged with what
is left.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.texts import slices
from tidemill.operators.relational import join_uneven
from tidemill.session import table_path

#: Bytes of text that a trie holds before it writes a subtree out.
TRIE_BYTES = 64 << 20


class Node:
    __slots__ = ("label", "below", "group")

    def __init__(self, label: bytes, group: tuple | None = None) -> None:
        self.label, self.below, self.group = label, {}, group


def merged(a: tuple | None, b: tuple) -> tuple:
    """Two parts of a group (digest, owner's rank, rows, rows that have the owner's id) as one."""
    if a is None:
        return b
    if a[1] == b[1]:
        return a[0], a[1], a[2] + b[2], a[3] + b[3]
    first = max(a, b, key=lambda g: g[1])
    return first[0], first[1], a[2] + b[2], first[3]


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``label`` stand in ``text`` at a place, by halving."""
    low, high = 0, len(label)
    while low < high:
        mid = (low + high + 1) // 2
        if text.startswith(label[low:mid], at + low):
            low = mid
        else:
            high = mid - 1
    return low


class TextTrie:
    """Groups by text, with subtrees written out where they hold more than ``limit`` bytes together."""

    def __init__(self, limit: int) -> None:
        self.root, self.limit, self.held, self.runs = Node(b""), limit, {}, []

    def add(self, text: bytes, group: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = Node(text[at:], group)
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at + 200
                return
            if not text.startswith(child.label, at):
                n = _shared(child.label, text, at)
                fork = Node(child.label[:n])
                child.label = child.label[n:]
                fork.below[child.label[0]] = child
                node.below[text[at]] = child = fork
            node, at = child, at + len(child.label)
        node.group = merged(node.group, group)

    def full(self) -> bool:
        return sum(self.held.values()) > self.limit

    def write_largest(self) -> None:
        """Move the largest subtree below the root to a sorted run."""
        first = max(self.held, key=self.held.get)
        del self.held[first]
        run = tempfile.TemporaryFile()
        for item in self._sorted(self.root.below.pop(first)):
            pickle.dump(item, run)
        self.runs.append(run)

    @staticmethod
    def _sorted(node: Node) -> Iterator[tuple[bytes, tuple]]:
        todo = [(b"", node)]
        while todo:
            before, node = todo.pop()
            text = before + node.label
            if node.group:
                yield text, node.group
            todo += ((text, node.below[k]) for k in sorted(node.below, reverse=True))

    @staticmethod
    def _read(run) -> Iterator[tuple[bytes, tuple]]:
        run.seek(0)
        with run:
            while True:
                try:
                    yield pickle.load(run)
                except EOFError:
                    return

    def groups(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text once, in order, with its group."""
        parts = [self._sorted(self.root), *map(self._read, self.runs)]
        for text, found in groupby(heapq.merge(*parts, key=lambda x: x[0]), key=lambda x: x[0]):
            group = None
            for _, part in found:
                group = merged(group, part)
            yield text, group


def copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Texts that more than one row has: ``text_sha256``, ``keep_id``, ``group_size`` and ``keep_rows`` (rows that have the kept id).

    ``keep`` says whether the smallest or the largest id owns a group. A null id
    owns one only if all its ids are null. Null texts count as empty.
    """
    sign = {"smallest": -1, "largest": 1}[keep]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("text", F.sha2("text", 256).alias("digest"), F.col("id"), F.lit(1).cast("long").alias("size"), F.lit(1).cast("long").alias("own"))
    names = ["text", "digest", "id", "size", "own"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def as_batches(groups: Iterator[tuple[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for text, (digest, (known, rank), n, own) in groups:
            held.append((text, digest, sign * rank if known else None, n, own))
            size += len(text) + 100
            if size > 1 << 22:
                yield _batch(held, names, kinds)
                held, size = [], 0
        if held:
            yield _batch(held, names, kinds)

    def merge(last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = TextTrie(trie_bytes)
            for part in slices(batches):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for text, digest, id, n, own in zip(texts, *(part.column(c).to_pylist() for c in names[1:])):
                    trie.add(text, (digest, (id is not None, 0 if id is None else sign * id), n, own))
                while trie.full():
                    if last:
                        trie.write_largest()
                    else:  # before the shuffle, what is merged so far can simply be sent
                        yield from as_batches(trie.groups())
                        trie = TextTrie(trie_bytes)
            found = trie.groups()
            yield from as_batches((b"", g) for _, g in found if g[2] > 1) if last else as_batches(found)

        return run

    schema = "text string, digest string, id long, size long, own long"
    sent = rows.mapInArrow(merge(False), schema).repartition(F.octet_length("text"), "digest")
    found = sent.mapInArrow(merge(True), schema)
    return found.select(F.col("digest").alias("text_sha256"), F.col("id").alias("keep_id"), F.col("size").alias("group_size"), F.col("own").alias("keep_rows"))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows)]
    arrays = [pa.array(columns[0], pa.binary()).cast(pa.string()), *(pa.array(c, k) for c, k in zip(columns[1:], kinds[1:]))]
    return pa.RecordBatch.from_arrays(arrays, names)


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest", carry: list[str] | None = None) -> DataFrame:
    """Per input row: the id column, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``keep_rows`` and ``carried`` (a struct of the columns named).

    A row is kept if it has its group's ``keep_id``. Repeated rows can share that
    id; ``keep_rows`` says how many do. See :func:`copies` for nulls.
    """
    carried = F.struct(*(F.col(c) for c in carry)) if carry else F.lit(None).cast("struct<none:int>")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.sha2(text, 256).alias("text_sha256"), carried.alias("carried"))
    found = join_uneven(rows, copies(docs, id_column, text_column, keep), "text_sha256", ["id"], "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_column), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"), "text_sha256", F.coalesce("keep_rows", F.lit(1)).alias("keep_rows"), "carried")


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """The input's rows and columns, with one row of each group of equal texts; of repeated rows that share the kept id, any one stays."""
    kept = exact_groups(docs, id_column, text_column, keep, docs.columns).where("kept")
    one = kept.where("keep_rows = 1").unionByName(kept.where("keep_rows > 1").dropDuplicates(["text_sha256"]))
    return one.select(*(F.col("carried")[c].alias(c) for c in docs.columns))


def copied_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: the latest document with the same text, and how many there are."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return exact_groups(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
