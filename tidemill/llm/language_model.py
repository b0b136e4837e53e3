"""Scores texts with a hashed maximum-entropy language model.

The next word is predicted in two factors: its class, by a softmax over
features of the words before it (the last word, the one before that, and
both), and the word within its class by its share of the class. Frequent words
are in one class when they follow the same words; all others get a class from
their hash.

Features are hashed into a table with at least one row for every token of the
corpus, and a row has a weight for each class seen with it. All partitions count
how often row and class meet. These sums are the observed part of the
likelihood's gradient, so each block of the table then takes its gradient steps
on its own. Weights and word counts stay in stored tables and are joined to
the texts that ask for them, so both grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.embeddings import spherical_kmeans, unit
from tidemill.llm.texts import WordHashes, mixed, slices, text_bytes
from tidemill.session import scratch_path, table_path

CLASSES = 32  # the first for the text's end, the next ones for words outside the shared table
HASHED = 4  # classes of such words, by hash; a power of two
COMMON = 1 << 15  # words in the shared table
SIGNS = 32  # frequent words that tell classes apart
STEPS = 8  # gradient steps of each row
DECAY = 0.4  # pull of the weights towards zero
GRAIN = 0.25  # weights are stored as multiples of this, from -LEVELS / 2 on
LEVELS = 64
ASKED = 1 << 22  # bytes of text whose features are looked up together
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)  # stand for a text's two ends
SLOTS = 1 << 18


def tokens_of(texts: list[bytes], hasher: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by END, and where texts begin."""
    words, begins, _, _ = hasher(texts)
    return np.insert(words, begins[1:], END), begins + np.arange(len(begins))


def tokens_in(table: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The same for a table's column ``text``, hashed in small pieces."""
    hasher, tokens, begins = WordHashes(fold=True), [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(table.to_batches() if isinstance(table, pa.Table) else [table]):
        words, starts = tokens_of(text_bytes(part), hasher)
        tokens.append(words)
        begins.append(starts[1:] + begins[-1][-1])
    return np.concatenate(tokens), np.concatenate(begins)


def _slot(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(46)).astype(np.int64)


@dataclass
class Model:
    """The shared table of common words (one to a slot), the classes' shares and sizes, and the stored table of features with 2**bits rows."""

    words: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    shares: np.ndarray
    features: str = ""
    bits: int = 16
    blocks: int = 1
    total: int = 0
    types: int = 0
    hashed_sizes: tuple[float, ...] = (1.0,) * HASHED
    part: float = 0.45  # of each weight that counts, as three features share the softmax; chosen on a split of training texts

    def common(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = _slot(tokens)
        return slot, self.words[slot] == tokens

    def classes_of(self, tokens: np.ndarray) -> np.ndarray:
        slot, common = self.common(tokens)
        return np.where(common, self.classes[slot], 1 + (tokens % np.uint64(HASHED)).astype(np.int64))


def features(tokens: np.ndarray, begins: np.ndarray, bits: int) -> np.ndarray:
    """The rows of each token's three features."""
    last = np.concatenate([[START], tokens[:-1]])
    last[begins[:-1]] = START
    before = np.concatenate([[START], last[:-1]])
    before[begins[:-1]] = START
    return np.stack([mixed(x) for x in (last + np.uint64(1), before + np.uint64(2), last * np.uint64(3) + before)]) >> np.uint64(64 - bits)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted keys without repeats; a plain sort is much faster here than numpy's hash table."""
    keys = np.sort(keys, axis=None)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def packed(values: np.ndarray) -> bytes:
    """Unsigned numbers in little space: all first bytes, then all second bytes and so on, compressed."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + (pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b"")


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view("<u8").ravel()


def _gaps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


def _edges(keys: np.ndarray, model: Model, shift: int = 0) -> np.ndarray:
    """Where each block's part begins in sorted keys, and the end; blocks are equal ranges of rows."""
    return np.searchsorted(keys, np.array([-(-(b << model.bits) // model.blocks) << shift for b in range(model.blocks + 1)], np.uint64))


def _by_block(edges: np.ndarray) -> list[tuple[int, slice]]:
    return [(b, slice(i, j)) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]


def gradient_steps(rows: np.ndarray, n: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights for sorted table rows and the classes' counts ``n`` there, from the classes' overall ``shares`` on.

    Each step adds the observed minus the expected count, less the decay, over
    the curvature; no weight moves by more than one at a time.
    """
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
    seen, weight = np.add.reduceat(n, first)[row], np.zeros(len(n), np.float32)
    unseen = 1 - np.add.reduceat(shares, first)
    for _ in range(STEPS):
        odds = shares * np.exp(weight)
        odds /= (unseen + np.add.reduceat(odds, first))[row]
        weight += np.clip((n - seen * odds - DECAY * weight) / (seen * odds * (1 - odds) + DECAY), -1, 1)
    return weight


def train_features(docs: DataFrame, model: Model) -> DataFrame:
    """The trained table: a row for every block, with sorted keys (table row, then class in five bits) and weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=2 * ASKED):
            tokens, begins = tokens_in(part)
            keys = np.sort(features(tokens, begins, model.bits) << np.uint64(5) | model.classes_of(tokens).astype(np.uint64), axis=None)
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, n = keys[first], np.diff(np.append(first, len(keys)))
            some = _by_block(_edges(keys, model, 5))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([b for b, _ in some], pa.int32()),
                "keys": pa.array([packed(_gaps(keys[at])) for _, at in some], pa.binary()), "counts": pa.array([packed(n[at]) for _, at in some], pa.binary())})

    def fit(found: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in found["keys"]])
        n = np.concatenate([unpacked(x.as_py()) for x in found["counts"]])
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, n = keys[first], np.add.reduceat(n, first).astype(np.float32)
        weights = gradient_steps(keys >> np.uint64(5), n, model.shares.astype(np.float32)[(keys & np.uint64(31)).astype(np.int64)])
        levels = np.clip(np.rint(weights / GRAIN) + LEVELS // 2, 0, LEVELS - 1)
        return pa.table({"block": found["block"][:1], "keys": pa.array([packed(_gaps(keys))], pa.binary()), "weights": pa.array([levels.astype(np.uint8).tobytes()], pa.binary())})

    counted = docs.mapInArrow(run, "block int, keys binary, counts binary").repartition(_buckets(docs.sparkSession), "block")
    return counted.groupBy("block").applyInArrow(fit, "block int, keys binary, weights binary")


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def look_up(texts: DataFrame, model: Model) -> DataFrame:
    """For the texts of every ``part``, what is stored of their features: places among the part's sorted features in a block, and weights."""
    def ask(found: pa.Table) -> pa.Table:
        keys = distinct(features(*tokens_in(found), model.bits))
        some = _by_block(_edges(keys, model))
        return pa.table({"block": pa.array([b for b, _ in some], pa.int32()), "part": pa.array([found["part"][0].as_py()] * len(some), pa.int64()),
                         "asked": pa.array([packed(_gaps(keys[at])) for _, at in some], pa.binary())})

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        keys, weights = np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        if stored.num_rows:
            keys, weights = np.cumsum(unpacked(stored["keys"][0].as_py()), dtype=np.uint64), np.frombuffer(stored["weights"][0].as_py(), np.uint8)
        places, found = [], []
        for x in asked["asked"]:
            want = np.cumsum(unpacked(x.as_py()), dtype=np.uint64) << np.uint64(5)
            start, end = np.searchsorted(keys, want), np.searchsorted(keys, want + np.uint64(32))
            many = end - start
            at = np.arange(many.sum()) + np.repeat(start - np.cumsum(many) + many, many)
            place = np.repeat(np.arange(len(want), dtype=np.uint64), many) << np.uint64(5) | keys[at] & np.uint64(31)
            places.append(packed(_gaps(place)))
            found.append(pa.compress(weights[at].tobytes(), codec="zstd", asbytes=True) if len(at) else b"")
        return pa.table({"part": asked["part"], "block": asked["block"], "places": pa.array(places, pa.binary()), "weights": pa.array(found, pa.binary())})

    asked = texts.groupBy("part").applyInArrow(ask, "block int, part long, asked binary")
    stored = texts.sparkSession.table(model.features)
    return asked.groupBy("block").cogroup(stored.groupBy("block")).applyInArrow(answer, "part long, block int, places binary, weights binary")


class ClassOdds:
    """The softmax over classes for the texts of one part, given what was looked up for them."""

    def __init__(self, hashes: np.ndarray, found: pa.Table, model: Model):
        order = np.argsort(hashes, axis=None)
        keys = hashes.ravel()[order]
        new = np.append(True, keys[1:] != keys[:-1])
        self.rows = np.empty(len(order), np.int64)
        self.rows[order] = np.cumsum(new) - 1
        self.rows, keys = self.rows.reshape(hashes.shape), keys[new]
        edges = _edges(keys, model)
        answers = sorted(zip(found["block"].to_pylist(), found["places"].to_pylist(), found["weights"].to_pylist()), key=lambda x: x[0])
        places, levels = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
        for b, place, weights in answers:
            places.append(np.cumsum(unpacked(place), dtype=np.uint64) + np.uint64(int(edges[b]) << 5))
            if weights:
                levels.append(np.frombuffer(pa.decompress(weights, decompressed_size=len(places[-1]), codec="zstd", asbytes=True), np.uint8))
        place = np.concatenate(places)
        self.row, self.kind = (place >> np.uint64(5)).astype(np.int64), (place & np.uint64(31)).astype(np.int64)
        # classes never seen with a feature keep a weight of zero
        self.weight = ((np.concatenate(levels).astype(np.float32) - LEVELS // 2) * (GRAIN * model.part)).astype(np.float32)
        self.start = np.searchsorted(self.row, np.arange(len(keys) + 1))
        self.prior = np.log(model.shares).astype(np.float32)
        # single words have few features with many classes, so their weights are spread out once
        single = np.zeros(len(keys), bool)
        single[self.rows[:2]] = True
        self.line = np.cumsum(single) - 1
        self.lines = np.zeros((single.sum(), CLASSES), np.float32)
        some = single[self.row]
        self.lines[self.line[self.row[some]], self.kind[some]] = self.weight[some]

    def __call__(self, at: slice) -> np.ndarray:
        """Natural log of every class's probability, for a run of tokens."""
        last, before, both = self.rows[:, at]
        many = self.start[both + 1] - self.start[both]
        entry = np.arange(many.sum()) + np.repeat(self.start[both] - np.cumsum(many) + many, many)
        cell = np.repeat(np.arange(len(both)) * CLASSES, many) + self.kind[entry]
        score = np.bincount(cell, self.weight[entry], len(both) * CLASSES).astype(np.float32).reshape(-1, CLASSES)
        score += self.prior + self.lines[self.line[last]] + self.lines[self.line[before]]
        score -= score.max(axis=1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def _totals(docs: DataFrame, work: Callable[[Iterator[list[bytes]]], np.ndarray], kind: type, width: int, blocks: int = 16) -> np.ndarray:
    """Run ``work`` on each partition's texts and add up the arrays that it returns, in blocks side by side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(text_bytes(part) for part in slices(batches))
        if made is not None:
            parts = [x.astype(kind).tobytes() for x in np.array_split(made, blocks)]
            yield pa.RecordBatch.from_arrays([pa.array(range(blocks)), pa.array(parts, pa.binary())], ["block", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), kind).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["block", "part"])

    found = docs.mapInArrow(run, "block long, part binary").repartition("block").mapInArrow(add, "block long, part binary").collect()
    return np.concatenate([np.frombuffer(r.part, float) for r in sorted(found, key=lambda r: r.block)] or [np.zeros(0)]).reshape(-1, width)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (by hash) and END occur in the column ``text``: rows ``word``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes(fold=True)
        for part in slices(batches, size=1 << 23):
            words, n = np.unique(tokens_of(text_bytes(part), hasher)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text_column: str = "text") -> tuple[Model, DataFrame]:
    """Learn from all rows; returns the model and the stored word counts. No rows give a model where all is unknown."""
    spark = docs.sparkSession
    docs = docs.select(F.col(text_column).cast("string").alias("text"))
    path = scratch_path(spark, "word-counts")
    count_words(docs).write.parquet(path)
    counts = spark.read.parquet(path)
    sizes = np.zeros((HASHED, 2), np.int64)  # tokens and different words, by what a word's hash leaves
    for r in counts.groupBy(F.col("word").bitwiseAND(HASHED - 1).alias("rest")).agg(F.sum("n").alias("n"), F.count("n").alias("types")).collect():
        sizes[r.rest] = r.n, r.types
    total, types = sizes.sum(axis=0).tolist()

    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    words, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    model = Model(np.zeros(SLOTS, np.uint64), np.ones(SLOTS, np.int64), np.zeros(SLOTS), np.ones(CLASSES), total=total, types=types)
    slot, first = np.unique(_slot(words), return_index=True)  # where two words meet, the more frequent one stays
    model.words[slot], model.counts[slot] = words[first], n[first]
    rest = (words[first] % np.uint64(HASHED)).astype(np.int64)
    sizes -= np.stack([np.bincount(rest, n[first], HASHED), np.bincount(rest, minlength=HASHED)], axis=1).astype(np.int64)
    model.hashed_sizes = tuple((sizes.sum(axis=1) + 1.0).tolist())
    place = np.full(SLOTS, -1)
    place[slot] = first

    def signs(texts: Iterator[list[bytes]]) -> np.ndarray | None:
        """How often each common word comes after each of the most frequent ones, with at most two words between."""
        hasher, table = WordHashes(fold=True), None
        for part in texts:
            tokens, _ = tokens_of(part, hasher)
            at, common = model.common(tokens)
            word = np.where(common, place[at], COMMON)
            sign = np.where(word < SIGNS, word, -1)
            for gap in (1, 2, 3):
                some = np.flatnonzero((sign[:-gap] >= 0) & (word[gap:] < COMMON))
                more = np.bincount(word[some + gap] * SIGNS + sign[some], minlength=COMMON * SIGNS)
                table = more if table is None else table + more
        return table

    near = _totals(docs, signs, np.int32, SIGNS)
    if len(near):
        near = np.sqrt(near[first] / np.maximum(1, near.sum(axis=0)))
        near = unit(near + 1e-9)
        centres = spherical_kmeans(near[np.argsort(first)], CLASSES - 1 - HASHED)
        model.classes[slot] = 1 + HASHED + np.argmax(near @ centres.T, axis=1)
    model.classes[slot[words[first] == END]] = 0
    share = np.bincount(model.classes[slot], n[first], CLASSES)
    share[1 : 1 + HASHED] += sizes[:, 0]
    model.shares = (share + 1) / (share.sum() + CLASSES)

    model.blocks = 1 + int((total / 10_000) ** 0.5)
    model.bits = max(model.bits, int(total).bit_length())
    path = scratch_path(spark, "features")
    model.features = path.rsplit("/", 1)[1].replace("-", "_")
    trained = train_features(docs, model).write.bucketBy(_buckets(spark), "block")  # so that lookups need not shuffle it
    trained.option("path", path).saveAsTable(model.features)
    return model, counts


def score(docs: DataFrame, model: Model, counts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per id: ``n_tokens``, ``n_known``, ``base_score`` (smoothed single words) and ``score`` (the model), both log10 probabilities.

    A null text is empty and has its end as only token. Rows that share an id, or have none, are added up.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ASKED
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("long"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "rare", "word", "n", "known", "base", "score"]
    share = np.log10(np.maximum(model.counts, 1)) - np.log10(np.maximum(1, np.bincount(model.classes, model.counts, CLASSES)))[model.classes]
    base = np.log10((model.counts + 1) / (model.total + model.types + 1))

    def run(part: pa.Table, looked_up: pa.Table) -> pa.Table:
        tokens, begins = tokens_in(part)
        slot, common = model.common(tokens)
        odds_of, classes = ClassOdds(features(tokens, begins, model.bits), looked_up, model), model.classes_of(tokens)
        value = np.empty(len(tokens))
        for at in range(0, len(tokens), 1 << 15):
            to = slice(at, at + (1 << 15))
            odds = odds_of(to)
            value[to] = odds[np.arange(len(odds)), classes[to]] / np.log(10)
        value += np.where(common, share[slot], 0)
        add = lambda x: np.add.reduceat(x, begins[:-1])
        ids, doc = part["id"].combine_chunks(), np.repeat(np.arange(part.num_rows), np.diff(begins))
        n = add(common.astype(np.int64))
        whole = (np.zeros(len(n), bool), np.arange(len(n)), n, n, add(np.where(common, base[slot], 0.0)), add(value))
        made = [pa.table([ids, *map(pa.array, whole)], names)]
        rare = np.flatnonzero(~common)
        if len(rare):
            order = rare[np.lexsort((tokens[rare], doc[rare]))]
            first = np.flatnonzero(np.append(True, (np.diff(doc[order]) != 0) | (tokens[order][1:] != tokens[order][:-1])))
            none = np.zeros(len(first))
            some = (none == 0, tokens[order[first]].view(np.int64), np.diff(np.append(first, len(order))), none.astype(np.int64), none, none)
            made.append(pa.table([ids.take(pa.array(doc[order[first]])), *map(pa.array, some)], names))
        return pa.concat_tables(made)

    found = rows.groupBy("part").cogroup(look_up(rows, model).groupBy("part")).applyInArrow(
        run, f"id {kind}, rare boolean, word long, n long, known long, base double, score double")
    joined = found.join(counts.select("word", F.col("n").alias("c"), F.lit(True).alias("rare")), ["word", "rare"], "left")
    c = F.coalesce("c", F.lit(0))
    part = lambda column, size: F.when(F.col("rare"), F.col("n") * F.log10((c + 1) / size)).otherwise(F.col(column))
    hashed_size = F.array(*map(F.lit, model.hashed_sizes))[F.col("word").bitwiseAND(HASHED - 1).cast("int")]
    return joined.groupBy("id").agg(
        F.sum("n").alias("n_tokens"),
        F.sum(F.when(c > 0, F.col("n")).otherwise(F.col("known"))).alias("n_known"),
        F.sum(part("base", F.lit(float(model.total + model.types + 1)))).alias("base_score"),
        F.sum(part("score", hashed_size)).alias("score"),
    ).withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id", parts: int = 7, part: int = 2) -> Column:
    """Whether a row is kept from training: one part in seven by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all ``documents`` under a model of those that are not held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    model, counts = train(docs.where(~held_out()))
    return score(docs, model, counts).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
