"""Packs tokenised documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. The remaining
pieces are dealt into groups of bounded size, and each group starts from a
best-fit placement that a local search then improves: pieces move between
underfull sequences, one for one, two for one, or alone, whenever that makes
the sum of squared fills grow, until the emptiest sequences are empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from struct import pack as pack_ids
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.texts import slices, text_bytes
from tidemill.session import table_path

#: Sequences that a search looks through for a better place, from the fullest on.
REACH = 48


class WordTokens(dict):
    """Maps a white-space separated word to its token ids (little-endian unsigned 32-bit).

    The tokenizer drops white space and never joins tokens across it, so words
    can be encoded once each and cached; at most ``room`` of them stay.
    """

    def __init__(self, path: str, room: int = 600_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.room = Tokenizer.from_file(path), room
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level vocabularies write as themselves
        rest = [b for b in range(256) if b not in plain]
        self.signs = {b: 256 + k for k, b in enumerate(rest)}

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in b".,;:!?|" and word[-2:-1].isalpha():  # signs after a letter are tokens of their own
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            if text.isalpha() and (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
                found = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.signs))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = pack_ids(f"<{len(found)}I", *found)
        if len(word) <= 64:
            if len(self) >= self.room:
                self.clear()
            self[word] = ids
        return ids


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenise whole texts, each followed by ``end_id``, and cut those longer than ``capacity``.

    One row per piece: the id column, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids_crc32``. A null text is
    empty and so has one piece of one token; repeated rows stay.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32"]
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(SparkFiles.get(name))
        for part in slices(batches, size=1 << 21):
            out = []
            for row, text in enumerate(text_bytes(part)):
                ids = b"".join(map(tokens.__getitem__, text.lower().split())) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    out.append((row, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            row, k, start, length, crc = np.array(out, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(k.astype(np.int32)), *map(pa.array, (start, length, crc))], names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long").toDF(id_column, *names[1:])


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Place pieces from the longest on, each in the fullest sequence that has room; returns the pieces of each."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, bins = 0, []
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        wide = open_rooms >> need
        if wide:
            room = need + (wide & -wide).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        by_room[room - need].append(chosen)
        open_rooms |= 1 << (room - need)
    return bins


def _exchange(giver: list[int], taker: list[int], size: list[int], room: int) -> bool:
    """Make the fuller ``taker`` fuller still by the best of a move, a swap or two for one; False if none fits."""
    best, chosen = 0, None
    back = sorted({size[b]: b for b in taker}.items())
    values = [0, *(v for v, _ in back)]
    outs = sorted({size[a]: a for a in giver}.items(), reverse=True)
    offers = [(v, (a,)) for v, a in outs]
    few = sorted(giver, key=lambda a: -size[a])[:REACH]
    offers += [(size[a] + size[b], (a, b)) for i, a in enumerate(few) for b in few[i + 1 :]]
    for value, pieces in offers:
        low = int(np.searchsorted(values, value - room))  # the smallest piece to take back that leaves no overflow
        if low < len(values) and best < value - values[low] <= room and (low == 0 or len(pieces) < 3):
            best, chosen = value - values[low], (pieces, back[low - 1][1] if low else None)
    if chosen is None:
        return False
    for a in chosen[0]:
        giver.remove(a)
        taker.append(a)
    if chosen[1] is not None:
        taker.remove(chosen[1])
        giver.append(chosen[1])
    return True


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the emptiest sequences into the fullest underfull ones, as long as exchanges help and fewer sequences could do."""
    size = lengths.tolist()
    least = -(-sum(size) // capacity)
    fill = [sum(size[i] for i in b) for b in bins]
    order = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=lambda b: fill[b])
    count, stuck = len(bins), 0
    while count > least and len(order) > 1 and stuck < REACH:
        giver, before = order.pop(0), len(order)
        for taker in order[: -REACH - 1 : -1]:
            while bins[giver] and fill[taker] < capacity and _exchange(bins[giver], bins[taker], size, capacity - fill[taker]):
                moved = sum(size[i] for i in bins[taker]) - fill[taker]
                fill[taker] += moved
                fill[giver] -= moved
            if not bins[giver]:
                break
        order = [b for b in order if fill[b] < capacity]
        if bins[giver]:
            stuck = 0 if len(order) < before else stuck + 1
        else:
            count, stuck = count - 1, 0
        if bins[giver] and len(order) < before:
            order.insert(0, giver)
    return [b for b in bins if b]


def pack(pieces: DataFrame, rows: int, capacity: int = 4096, group_size: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``.

    ``rows`` is about how many there are; they are dealt evenly into groups of about
    ``group_size``, each packed by itself. Sequences have no gaps from offset 0.
    """
    groups = max(1, round(rows / group_size))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        used, held, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in _with_end(batches):
            if batch is not None and batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n and (batch is None or n >= 2 * group_size):
                table = pa.Table.from_batches(held).combine_chunks()
                lengths = table.column("length").to_numpy()
                bins = improve(best_fit(lengths, capacity), lengths, capacity)
                order = np.array([i for b in bins for i in b])
                counts = np.array([len(b) for b in bins])
                ends = np.cumsum(lengths[order])
                first = np.cumsum(counts) - counts
                offset = ends - lengths[order] - np.repeat((ends - lengths[order])[first], counts)
                table = table.take(pa.array(order))
                table = table.append_column("sequence_id", pa.array(used + np.repeat(np.arange(len(bins)), counts)))
                yield from table.append_column("offset", pa.array(offset)).to_batches(max_chunksize=50_000)
                used, held, n = used + len(bins), [], 0

    return pieces.repartition(groups).mapInArrow(run, f"{schema}, sequence_id long, offset long")


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Tokenise, cut and pack a table of documents; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(docs, tokenizer_path, capacity), docs.count(), capacity)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of the ``documents`` table and their places in sequences of at most 4096 tokens.

    The tokenizer is the lower-casing word vocabulary in the folder TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(table_path(source_dir, "documents")), tokenizer_path)
