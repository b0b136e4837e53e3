"""Mines phrases of up to five words that stand together more often than their parts would by chance.

Counting takes three passes over the texts: single words, pairs, and longer
phrases. A phrase cannot be more frequent than a part of it, so a later pass
skips phrases with a part that is known to be rare. What is known travels as a
bitmap of bounded size. Its rare errors let some phrases through that are then counted
in vain; every count is exact.

Each task counts in a trie of word ids. Near its root, words are branches; below
hang hash containers for whole rests of phrases, and a container that grows too
large bursts into a branch of smaller ones. When the trie holds too much, its
largest subtrees are written out whole as sorted runs. The runs of all tasks
meet by a hash of the whole phrase, not of its first words: a first word that
very many phrases share would fill one partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.texts import mixed, slices, text_bytes
from tidemill.operators.relational import join_uneven, top_k_per_group
from tidemill.session import scratch_path, table_path

#: A byte that no UTF-8 text holds, for the ends of pieces.
END = b"\xff"
PIECE_ENDS = b".,;:!?\n\v\f\r"
READ_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz" + END * len(PIECE_ENDS))

#: Phrases that one container, one task's trie and one task's word list hold.
CONTAINER, TRIE, WORDS = 4096, 400_000, 500_000
#: Most bits of a bitmap of known phrases: 64 MB.
MOST_BITS = 1 << 29
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Branch(dict):
    """Children by word id; each is a branch or a container (rest of a phrase -> count)."""


class PhraseTrie:
    """Counts of phrases, which are tuples of word ids."""

    def __init__(self) -> None:
        self.root, self.held = Branch(), 0

    def add(self, phrase: tuple[int, ...], count: int) -> None:
        parent, word, at = self.root, phrase[0], 1
        held = parent.get(word)
        while type(held) is Branch:
            parent, word, at = held, phrase[at] if at < len(phrase) else -1, at + 1
            held = parent.get(word)
        if held is None:
            held = parent[word] = {}
        rest = phrase[at:]
        if rest in held:
            held[rest] += count
            return
        held[rest] = count
        self.held += 1
        if len(held) > CONTAINER:
            parent[word] = burst = Branch()
            for rest, n in held.items():
                burst.setdefault(rest[0] if rest else -1, {})[rest[1:]] = n

    def take(self, keep: int) -> Iterator[list[tuple[tuple[int, ...], int]]]:
        """Remove whole subtrees, the largest first, until at most ``keep`` phrases stay; each one's phrases and counts."""
        sizes = {word: _size(held) for word, held in self.root.items()}
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= keep:
                return
            self.held -= sizes[word]
            yield list(_phrases((word,), self.root.pop(word)))


def _size(held: dict) -> int:
    return sum(map(_size, held.values())) if type(held) is Branch else len(held)


def _phrases(before: tuple[int, ...], held: dict) -> Iterator[tuple[tuple[int, ...], int]]:
    if type(held) is Branch:
        for word, below in held.items():
            yield from _phrases(before if word < 0 else (*before, word), below)
    else:
        for rest, count in held.items():
            yield before + rest, count


class Words:
    """Ids of words, given in order of appearance; -1 for the end of a piece."""

    def __init__(self) -> None:
        self.ids, self.names, self.codes = {END: -1, b"": -1}, [], np.zeros(0, np.uint64)

    def of(self, texts: list[bytes]) -> np.ndarray:
        """The word ids of texts, with pieces and texts apart."""
        joined = END.join(texts).translate(READ_AS).replace(END, b" " + END + b" ")
        whole = pa.StringArray.from_buffers(1, pa.py_buffer(np.array([0, len(joined)], np.int32)), pa.py_buffer(joined))
        found = pc.ascii_split_whitespace(whole).flatten().cast(pa.binary()).dictionary_encode()
        names = found.dictionary.to_pylist()
        new = [w for w in names if w not in self.ids]
        self.ids.update(zip(new, range(len(self.names), len(self.names) + len(new))))
        self.names += new
        self.codes = np.append(self.codes, np.array([word_code(w) for w in new], np.uint64))
        return np.array([self.ids[w] for w in names], np.int64)[found.indices.to_numpy()]


def word_code(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def phrase_code(codes: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit code for phrases, from the codes of their first words, of their second ones and so on."""
    code = codes[0]
    for more in codes[1:]:
        code = code * _STEP + more
    return code


class Known:
    """The bitmap of phrases of one length that may be frequent."""

    def __init__(self, length: int, bits: int, buckets: dict[int, bytes]) -> None:
        self.length, self.bits = length, bits
        self.map = np.zeros(bits // 8, np.uint8)
        for bucket, held in buckets.items():
            self.map[4096 * (bucket - 1) :][: len(held)] = np.frombuffer(held, np.uint8)

    def has(self, code: np.ndarray) -> np.ndarray:
        slot = slot_of(code, self.bits)
        return self.map[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0


def slot_of(code: np.ndarray, bits: int) -> np.ndarray:
    return (mixed(code) & np.uint64(bits - 1)).astype(np.int64)


def phrases_in(ids: np.ndarray, codes: np.ndarray, lengths: Sequence[int], known: Known | None) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The different phrases of the lengths asked for, as columns of word ids, and their counts; without those that ``known`` rules out."""
    at = np.flatnonzero(ids >= 0)
    node = ids[at]
    code = codes[node]
    for n in range(1, lengths[-1] + 1):
        if n > 1:  # a phrase of n words needs the two of n - 1 that begin here and one word later
            here = np.flatnonzero(np.diff(at) == 1)
            at = at[here]
            word = ids[at + n - 1]
            node, code = node[here] << 32 | word, code[here] * _STEP + codes[word]
        if known and n == known.length:
            kept = known.has(code)
            at, node, code = at[kept], node[kept], code[kept]
        _, first, node, count = np.unique(node, return_index=True, return_inverse=True, return_counts=True)
        if n in lengths:
            yield [ids[at[first] + k] for k in range(n)], count


def _runs(docs: DataFrame, lengths: Sequence[int], known: Known | None) -> DataFrame:
    """Sorted runs of phrases with their counts in one part of the texts: ``lang``, ``phrase``, ``words``, ``f``."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def rows(lang: str, phrases: list, names: list[bytes]) -> pa.RecordBatch:
        named = sorted((b" ".join([names[w] for w in p]), len(p), f) for p, f in phrases)
        text, n, f = zip(*named)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(text)), pa.array(text, pa.binary()).cast(pa.string()), pa.array(n, pa.int32()), pa.array(f, pa.int64())],
            ["lang", "phrase", "words", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tries, known = Words(), {}, sent.value
        for part in slices(batches, size=1 << 23):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), text_bytes(part)):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                trie = tries.setdefault(lang, PhraseTrie())
                for columns, counts in phrases_in(words.of(texts), words.codes, lengths, known):
                    for phrase, count in zip(zip(*(c.tolist() for c in columns)), counts.tolist()):
                        trie.add(phrase, count)
            held = sum(t.held for t in tries.values())
            fresh = len(words.names) > WORDS
            if held > TRIE or fresh:
                for lang, trie in tries.items():
                    for phrases in _joined(trie.take(0 if fresh else trie.held * TRIE // (2 * held))):
                        yield rows(lang, phrases, words.names)
            if fresh:
                words = Words()
        for lang, trie in tries.items():
            for phrases in _joined(trie.take(0)):
                yield rows(lang, phrases, words.names)

    return docs.mapInArrow(run, "lang string, phrase string, words int, f long")


def _joined(subtrees: Iterator[list], size: int = 50_000) -> Iterator[list]:
    """Small subtrees together, so that runs are not too short."""
    held: list = []
    for phrases in subtrees:
        held += phrases
        if len(held) >= size:
            yield held
            held = []
    if held:
        yield held


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared scratch folder and read it from there."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _known(frequent: DataFrame, length: int) -> Known:
    """The bitmap of these phrases, with 16 to 32 bits for each up to ``MOST_BITS`` in all."""
    bits = min(MOST_BITS, max(1 << 18, 1 << (16 * frequent.count()).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [p.split(b" ") for p in text_bytes(batch, "phrase")]
            code = phrase_code([np.array([word_code(w[k]) for w in words], np.uint64) for k in range(length)])
            yield pa.RecordBatch.from_arrays([pa.array(slot_of(code, bits) + 1)], ["slot"])

    slots = frequent.select("phrase").mapInArrow(run, "slot long")
    buckets = slots.groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("held"))
    return Known(length, bits, {r.bucket: bytes(r.held) for r in buckets.toLocalIterator()})


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """For rows of ``lang`` and ``text``: phrases found at least ``least`` times in a language, and each language's number of words.

    The first frame has ``lang``, ``phrase``, ``words`` and ``f``, the second ``lang`` and ``n``.
    """
    found, totals, known = [], None, None
    for lengths in [(1,), (2,), tuple(range(3, longest + 1))]:
        if lengths and lengths[0] <= longest:
            # Dealt out by hand, as another merge within each task would find next to nothing.
            runs = _runs(docs, lengths, known).repartition("lang", "phrase")
            counts = runs.groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.sum("f").alias("f"))
            counts = _stored(counts if totals is None else counts.where(F.col("f") >= least), "phrases")
            if totals is None:
                totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
            found.append(counts.where(F.col("f") >= least))
            known = _known(found[-1], lengths[0]) if lengths[0] < min(3, longest) else None
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every, totals


def _parts(words: Column, shortest: int, least_off: int) -> Column:
    """All runs of neighbouring words with at least ``shortest`` words, and at least ``least_off`` fewer than there are."""
    sizes = F.filter(F.sequence(F.lit(1), F.size(words)), lambda n: (n >= shortest) & (n <= F.size(words) - least_off))
    return F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda k: F.array_join(F.slice(words, k, n), " "))))


def collocations(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 5, least: int = 100, absorb: int = 100, top: int | None = 2000,
) -> DataFrame:
    """Phrases of 2 to ``longest`` words by how much more often they occur than their parts would together.

    Texts are cut into pieces at punctuation and line ends, and pieces into
    words at spaces and tabs; A-Z count as a-z. With ``a`` the phrase's count
    (at least ``least``), ``l`` and ``r`` those of its two parts at a cut and
    ``n`` all words of the language, the score is 1000·a·n / (l·r), rounded down, at the cut where it
    is lowest. A phrase goes if a longer one holds it and has at least ``absorb`` percent of its count.
    Each language's first ``top`` phrases are returned with their ``rank`` (None: all).

    A null text is empty, and rows with a null language count as ``und``. Repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    every, totals = frequent_phrases(docs, longest, least)
    words = F.split("phrase", " ")
    phrases = every.where("words > 1")

    inside = phrases.where("words > 2").select("lang", F.explode(F.array_distinct(_parts(words, 2, 1))).alias("phrase"), "f")
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    left = phrases.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorb * F.col("f")))

    cuts = left.select("lang", "phrase", "f", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = cuts.select("lang", "phrase", "f", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size(words) - F.col("k")).alias("rest"))
    for name, column in (("first", "l"), ("rest", "r")):
        counts = every.select(F.struct("lang", F.col("phrase").alias("p")).alias("part"), F.col("f").alias(column))
        cuts = join_uneven(cuts.withColumn("part", F.struct("lang", F.col(name).alias("p"))), counts, "part", ["phrase"]).drop("part")
    exact = "cast({} as decimal(19,0))"
    score = F.expr(f"(1000 * {exact.format('f')} * {exact.format('n')}) div ({exact.format('l')} * {exact.format('r')})")
    scored = join_uneven(cuts, totals, "lang", ["phrase"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min_by(F.struct(F.col("f").alias("a"), "l", "r", "n", "score"), F.struct("score", "k")).alias("c"))
    result = lowest.select("lang", "phrase", "c.*")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    if top is None:
        return result.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return top_k_per_group(result, ["lang"], order, top)


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the ``documents`` table."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return collocations(docs).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
