"""Removes passages that earlier text already holds, by joining the documents' word windows on their hashes.

A block is a few megabytes of documents whose runs of ``window`` words are
indexed by hash with their first place. A window that its own block or another
one has at an earlier place is repeated, and repeated windows that are
neighbours in a document make up one span. No single earlier passage is
followed word by word: every window is looked up on its own, so the spans are
whole also where a passage goes on from one earlier text into the next.

The blocks' indexes meet in buckets chosen by a window's anchor, the run of a
few words in it with the smallest hash. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so an index travels as short runs. A
block sends each different window once, however often it occurs there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.texts import WordHashes, mixed, slices, text_bytes, window_hashes
from tidemill.session import table_path

ANCHOR = 6


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window: the smallest anchor hash in it; and the window hashes."""
    whole = window_hashes(words, window, 0xD6E8FEB86659FD93)
    low = window_hashes(words, ANCHOR, 0xA0761D6478BD642F)
    reach, width = window - ANCHOR + 1, 1
    while width * 2 <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(whole)], low[reach - width :][: len(whole)]), whole


def _runs(fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs begin, given the entries that begin one, and how long each is."""
    first = np.flatnonzero(fresh)
    return first, np.diff(np.append(first, len(fresh)))


def index_block(ids: np.ndarray, texts: list[bytes], window: int, buckets: int, hasher: WordHashes) -> Iterator[tuple]:
    """The block's windows by bucket: hashes, and the runs of windows (id, first word, number) they come from.

    Rows without hashes hold the runs that the block itself has at an earlier place.
    """
    order = np.argsort(ids, kind="stable")
    ids, texts = ids[order], [texts[k] for k in order]
    words, begins, _, _ = hasher(texts)
    low, whole = anchors(words, window)
    doc = np.repeat(np.arange(len(texts)), np.diff(begins))[: len(whole)]
    at = np.flatnonzero(np.arange(len(whole)) + window <= begins[doc + 1])
    if not len(at):
        return
    doc, hashes, start = doc[at], whole[at], at - begins[doc[at]]
    bucket = (mixed(low[at]) % np.uint64(buckets)).astype(np.int64)

    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    earliest = np.empty(len(at), np.int64)
    earliest[order] = order[new][np.cumsum(new) - 1]
    known = (ids[doc[earliest]] < ids[doc]) | (start[earliest] < start)

    place = bucket * 2 + known
    first, length = _runs(np.append(True, (np.diff(at) != 1) | (np.diff(doc) != 0) | (np.diff(place) != 0)))
    order = np.argsort(place[first], kind="stable")
    first, length = first[order], length[order]
    ends = np.cumsum(length)
    hashes = hashes[np.repeat(first - ends + length, length) + np.arange(len(at))]
    for a, n in zip(*_runs(np.append(True, np.diff(place[first]) != 0))):
        b, key = a + n, int(place[first[a]])
        sent = None if key & 1 else hashes[ends[a] - length[a] : ends[b - 1]].tobytes()
        runs = (np.diff(ids[doc[first[a:b]]], prepend=0), start[first[a:b]].astype(np.int32), length[a:b].astype(np.int32))
        yield key >> 1, sent, *(x.tobytes() for x in runs)


def repeated_in_bucket(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows (id, first word, number) that some block has at an earlier place."""
    out, ids, starts, lengths, hashes = [], [], [], [], []
    for _, sent, *runs in zip(*(rows.column(k).to_pylist() for k in range(5))):
        run = np.cumsum(np.frombuffer(runs[0], np.int64)), *(np.frombuffer(x, np.int32).astype(np.int64) for x in runs[1:])
        if sent is None:
            out.append(run)
            continue
        hashes.append(np.frombuffer(sent, np.uint64))
        for all_runs, x in zip((ids, starts, lengths), run):
            all_runs.append(x)
    if hashes:
        code, run_id, run_start, length = map(np.concatenate, (hashes, ids, starts, lengths))
        run = np.repeat(np.arange(len(length)), length)
        start = np.arange(len(code)) - np.repeat(np.cumsum(length) - length, length) + run_start[run]
        order = np.argsort(code)
        new = np.append(True, code[order][1:] != code[order][:-1])
        again = ~new | np.append(~new[1:], False)
        some = order[again]
        some = some[np.lexsort((start[some], run_id[run[some]], code[some]))]
        if len(some):
            new = np.append(True, code[some][1:] != code[some][:-1])
            first = some[new][np.cumsum(new) - 1]
            late = np.sort(some[(run_id[run[first]] < run_id[run[some]]) | (start[first] < start[some])])
            if len(late):
                first, length = _runs(np.append(True, (np.diff(late) != 1) | (np.diff(run[late]) != 0)))
                out.append((run_id[run[late[first]]], start[late[first]], length))
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, np.int64),) * 3


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20) -> DataFrame:
    """Spans of words (``id``, ``start``, ``words``) covered by windows that occur earlier: at a smaller id, or before in the same text."""
    rows = _rows(docs, id_column, text_column)
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["bucket", "hashes", "ids", "starts", "lengths"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes()
        kinds = [pa.int32(), *[pa.binary()] * 4]
        for part in slices(batches):
            found = list(index_block(part.column("id").to_numpy(), text_bytes(part), window, buckets, hasher))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], names)

    def match(rows: pa.Table) -> pa.Table:
        ids, starts, lengths = repeated_in_bucket(rows)
        return pa.table({"id": ids, "start": starts, "words": lengths + window - 1})

    sent = rows.mapInArrow(index, "bucket int, hashes binary, ids binary, starts binary, lengths binary")
    return sent.groupBy("bucket").applyInArrow(match, "id long, start long, words long")


def _rows(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    text = F.col(text_column).cast("string")
    own = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)  # rows without an id come last, each text as a document of its own
    return docs.select(F.coalesce(F.col(id_column).cast("long"), own).alias("id"), text.alias("text"), *more)


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, carry: list[str] | None = None,
) -> DataFrame:
    """Per input row: the id column, ``n_words``, ``n_removed``, ``kept`` (the words left, joined by one space) and ``carried`` (a struct of the columns named).

    A null text has no words. Rows that share an id are versions of one
    document: they never repeat each other at the same place, and a span found
    in one is removed from all. Rows without an id come after all others, in
    the order of their texts' hashes; only those of equal text share a document.
    """
    spans = repeated_spans(docs, id_column, text_column, window)
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    row = F.struct(*(F.col(c) for c in carry)) if carry else F.lit(None).cast("struct<none:int>")
    carried = F.struct(F.col(id_column).cast("long").alias("id"), row.alias("row"))
    rows = _rows(docs, id_column, text_column, carried.alias("carried")).join(spans, "id", "left").select(
        "id", "text", "carried", F.col("spans.start").alias("starts"), F.col("spans.words").alias("lengths"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for text, starts, lengths in zip(text_bytes(part), part.column("starts").to_pylist(), part.column("lengths").to_pylist()):
                words = text.split()
                n = len(words)
                if starts:
                    edge = np.zeros(n + 1, np.int64)
                    np.add.at(edge, np.minimum(starts, n), 1)
                    np.add.at(edge, np.minimum(np.add(starts, lengths), n), -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                out.append((n, n - len(words), b" ".join(words).decode()))
            n, removed, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), part.column("carried")],
                ["id", "n_words", "n_removed", "kept", "carried"])

    done = rows.mapInArrow(remove, f"id long, n_words long, n_removed long, kept string, carried {rows.schema['carried'].dataType.simpleString()}")
    return done.select(F.col("carried.id").alias(id_column), "n_words", "n_removed", "kept", F.col("carried.row").alias("carried"))


def kept_text_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: words, removed words, and the SHA-256 of what is left."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
