"""Byte-level BPE encoding and decoding of whole texts.

A text is first split by the usual pattern for byte-level vocabularies
(contractions, then runs of letters, numbers and other signs with one space
before them, then white space). No regular expression runs: each code point
gets a class, each class is a function from automaton state to automaton
state, and functions compose associatively. Rows of a matrix of code points
are therefore scanned side by side before any row's entering state is known;
the states that follow show where every slice begins. Slices are merged by
rank once and cached.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.texts import slices
from tidemill.session import table_path

# What a code point is to the split pattern. White space differs by what follows it:
# the last one before a word is set apart, and a space there joins the word.
LETTER, NUMBER, SIGN, GAP, LAST_SPACE, LAST_GAP, SHORT_TAIL, LONG_TAIL, END_OF_TEXT = range(9)
# What the scan is inside of after a code point; OWED_1 and OWED_2 wait for a contraction's letters.
IN_LETTERS, IN_NUMBERS, IN_SIGNS, AFTER_SPACE, OWED_1, OWED_2, CLOSED, IN_GAP = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a slice begins at this code point."""
    if kind == END_OF_TEXT:
        return CLOSED, True
    if kind == GAP:
        return IN_GAP, state != IN_GAP
    if kind == LAST_SPACE:
        return AFTER_SPACE, True
    if kind == LAST_GAP:
        return CLOSED, True
    if state in (OWED_1, OWED_2):
        return (CLOSED if state == OWED_1 else OWED_1), False
    if kind in (SHORT_TAIL, LONG_TAIL):
        if state in (IN_SIGNS, AFTER_SPACE):
            return IN_SIGNS, False
        return (OWED_1 if kind == SHORT_TAIL else OWED_2), True
    inside = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS}[kind]
    return inside, state not in (inside, AFTER_SPACE)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of every code point; composition of a function with a class; functions as rows of states; slice starts."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    # The classes that tiktoken itself uses, as libraries follow different Unicode versions: it leaves out what a pattern does not match.
    raw = {bytes([b]): b for b in range(256)}
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", GAP)):
        matched = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=raw, special_tokens={}).encode_ordinary(every)
        kinds[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), np.uint32)] = kind
    single = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)]
    known, after = {tuple(range(8)): 0}, []
    queue = list(known)
    for function in queue:
        after.append([])
        for then in single:
            both = tuple(then[s] for s in function)
            if both not in known:
                known[both] = len(known)
                queue.append(both)
            after[-1].append(known[both])
    starts = np.array([[_step(s, k)[1] for k in range(9)] for s in range(8)])
    return kinds, np.array(after, np.uint16), np.array(queue, np.uint8), starts


def slice_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined, each with one sign behind it; where slices and those signs begin; the signs' places."""
    kinds, after, functions, begins = _tables()
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    stops = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind = kinds[points]
    white = kind == GAP
    white[stops] = True
    last = np.flatnonzero(white[:-1] & ~white[1:])
    kind[last] = np.where(points[last] == 32, LAST_SPACE, LAST_GAP)
    tail = np.flatnonzero(points == 39)
    if len(tail):
        one, two = (np.where(tail + k < len(points), points[np.minimum(tail + k, len(points) - 1)], 0) for k in (1, 2))
        kind[tail[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_TAIL
        pairs = [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")]
        kind[tail[np.isin(one.astype(np.int64) << 21 | two, pairs)]] = LONG_TAIL
    kind[stops] = END_OF_TEXT

    width = max(1, int(len(kind) ** 0.5) // 2)
    grid = np.full(-(-len(kind) // width) * width, END_OF_TEXT, np.uint8)
    grid[: len(kind)] = kind
    columns = np.ascontiguousarray(grid.reshape(-1, width).T)
    before = np.zeros((width + 1, columns.shape[1]), np.uint16)  # what each row's first code points do to any state
    for k in range(width):
        before[k + 1] = after[before[k], columns[k]]
    entering, state = np.empty(columns.shape[1], np.uint8), CLOSED
    for row, whole in enumerate(before[-1].tolist()):
        entering[row] = state
        state = functions[whole, state]
    states = functions[before[:-1], entering]
    return joined, np.flatnonzero(begins[states, columns].T.ravel()[: len(kind)]), stops


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a vocabulary file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger(dict):
    """Maps a slice of text to its token ids (little-endian unsigned 32-bit). At most ``room`` slices stay cached."""

    def __init__(self, ranks: dict[bytes, int], room: int = 500_000):
        super().__init__()
        self.ranks, self.room = ranks, room
        self.codes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = self.codes.get(raw)
        if ids is None:
            ids = b"".join(map(self.codes.__getitem__, self.merge(raw) if len(raw) <= 64 else self.merge_long(raw)))
        if len(raw) <= 64:
            if len(self) >= self.room:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, raw: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, leftmost first, until no pair is in the vocabulary."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [raw[i : i + 1] for i in range(len(raw))]
        pairs = [rank(raw[i : i + 2], none) for i in range(len(raw) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        return parts

    def merge_long(self, raw: bytes) -> list[bytes]:
        """The same with a heap, for slices so long that searching all pairs again would be slow."""
        ranks = self.ranks
        end = list(range(1, len(raw) + 1))  # a part is known by its first byte's place; 0: joined to the one before
        previous = list(range(-1, len(raw) - 1))
        heap = [(r, i, i + 2) for i in range(len(raw) - 1) if (r := ranks.get(raw[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, to = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= len(raw) or end[middle] != to:
                continue
            end[i], end[middle] = to, 0
            if to < len(raw):
                previous[to] = i
                if (r := ranks.get(raw[i : end[to]])) is not None:
                    heapq.heappush(heap, (r, i, end[to]))
            if i and (r := ranks.get(raw[previous[i] : to])) is not None:
                heapq.heappush(heap, (r, previous[i], to))
        out, i = [], 0
        while i < len(raw):
            out.append(raw[i : end[i]])
            i = end[i]
        return out


def encode_texts(texts: list[str], merger: Merger) -> list[bytes]:
    """Token ids of each text, little-endian unsigned 32-bit."""
    if not texts:
        return []
    joined, starts, stops = slice_starts(texts)
    edges = np.searchsorted(starts, stops).tolist()
    places = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(places, places[1:])]
    out, first = [], 0
    for stop in edges:
        out.append(b"".join(map(merger.__getitem__, pieces[first:stop])))
        first = stop + 1
    return out


class Decoder:
    """Turns ids back into bytes through one block of all tokens and their offsets in it."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.block = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token begins in the decoded bytes, and their length."""
        return np.concatenate([[0], np.cumsum(self.lengths[ids])])

    def __call__(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        begins = self.offsets(tokens)
        return self.block[np.repeat(self.starts[tokens] - begins[:-1], self.lengths[tokens]) + np.arange(begins[-1])].tobytes()


def ship_file(spark: SparkSession, path: str) -> str:
    """Hand a small local file to every executor; returns the name to look it up by there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts. One row per input row: the id column and ``ids`` (binary, little-endian unsigned 32-bit).

    Null and empty texts give empty ids; repeated rows stay; other columns are left out.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return _mapped(rows, ranks_path, "text", lambda ranks: _encoder(Merger(ranks))).toDF(id_column, "ids")


def decode(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded`` (binary: the UTF-8 bytes) to rows of the id column and ``ids``."""
    rows = encoded.select(F.col(id_column).alias("id"), F.col("ids"))
    return _mapped(rows, ranks_path, "ids", lambda ranks: _decoder(Decoder(ranks)), keep=True).toDF(id_column, "ids", "decoded")


def _encoder(merger: Merger) -> Callable:
    return lambda column: encode_texts([t or "" for t in column.to_pylist()], merger)


def _decoder(decoder: Decoder) -> Callable:
    return lambda column: [decoder(x or b"") for x in column.to_pylist()]


def _mapped(rows: DataFrame, ranks_path: str, column: str, build: Callable, keep: bool = False) -> DataFrame:
    name = ship_file(rows.sparkSession, ranks_path)
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = build(read_ranks(SparkFiles.get(name)))
        for part in slices(batches, column, 1 << 21):
            made = pa.array(work(part.column(column)), pa.binary())
            kept = [part.column(column)] if keep else []
            yield pa.RecordBatch.from_arrays([part.column("id"), *kept, made], ["id", *["ids"] * keep, "out"])

    return rows.mapInArrow(run, f"id {kind}, {'ids binary, ' * keep}out binary")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: token count and SHA-256 of its ids and of the bytes decoded from them.

    The ranks are those of the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
