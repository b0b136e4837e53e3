"""Scores toxic language with a weighted finite-state grammar of clauses.

Five small transducers read a clause's words: insults, threats, who is meant,
negation, and reported speech. Their composition is one machine that says of
every insult or threat whether it is aimed at somebody, negated or only
reported. A document's score comes from its matched clauses, never from a word
without its clause. The insults' stems and all weights are learned from labels, so
languages without a word list are covered too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.texts import slices
from tidemill.session import table_path

#: Word lists of the fixed transducers, in English, German, French and Spanish.
TARGETS = "you your you're he she they him her them du dich ihr euch er sie tu toi vous il elle ils tú usted vosotros él ella ellos".split()
NEGATIONS = "not no never isn't don't nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says wrote called quoted alleged reportedly sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
THREATS = "kill hurt destroy töten umbringen tuer frapper matar golpear".split()
#: Insults known without labels.
INSULTS = "idiot moron scum stupid pathetic worthless loser".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
_KINDS = {w: k for k, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words}
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n|]")


def _near(kind: int, span: int) -> dict[tuple[int, int], int]:
    """Counts down the words that a word of this kind bears on."""
    return {(s, k): span if k == kind else max(0, s - 1) for s in range(span + 1) for k in range(6)}


def _since(kind: int) -> dict[tuple[int, int], int]:
    """Holds from a word of this kind to the clause's end."""
    return {(s, k): int(s or k == kind) for s in range(2) for k in range(6)}


def compose(*machines: dict[tuple[int, int], int]) -> dict[tuple[tuple, int], tuple]:
    """The product machine: it is in one state of each at once."""
    states = product(*({s for s, _ in m} for m in machines))
    return {(s, k): tuple(m[x, k] for m, x in zip(machines, s)) for s in states for k in range(6)}


GRAMMAR = compose(_near(TARGET, 4), _near(NEGATION, 3), _since(REPORT))
START = (0, 0, 0)


class Grammar:
    """Finds clauses with an insult or threat and sums their weights: all, of threats, and of what is aimed, negated or reported."""

    def __init__(self, stems: dict[str, float]):
        self.stems = ahocorasick.Automaton()
        for stem, weight in {**{w: (THREAT, 1.0) for w in THREATS}, **{s: (INSULT, w) for s, w in stems.items()}}.items():
            self.stems.add_word(stem, (len(stem), *weight))
        self.stems.make_automaton()

    def __call__(self, text: str) -> list[float]:
        text, sums, done = text.lower(), [0.0] * 5, -1
        hits: dict[int, tuple[int, float]] = {}
        for end, (size, kind, weight) in self.stems.iter(text):
            begin = end - size + 1
            if (begin == 0 or not text[begin - 1].isalpha()) and (begin not in hits or hits[begin][1] < weight):
                hits[begin] = kind, weight
        for begin in sorted(hits):
            if begin < done:
                continue
            first = max((text.rfind(c, 0, begin) for c in ".!?;:\n|"), default=-1) + 1
            last = CLAUSE_END.search(text, begin)
            done, state = last.start() if last else len(text), START
            for word in WORD.finditer(text, first, done):
                kind, weight = hits.get(word.start(), (_KINDS.get(word[0], OTHER), 0.0))
                if weight:
                    for k, counts in enumerate((True, kind == THREAT, state[0], state[1], state[2])):
                        sums[k] += weight * bool(counts)
                state = GRAMMAR[state, kind]
        return [min(s, 20.0) for s in sums]


def stems_of(text: str) -> set[str]:
    """Beginnings of 4 to 9 letters of the text's words."""
    words = set(WORD.findall(text.lower()))
    return {w[:k] for w in words for k in range(4, 10) if len(w) >= k}


def learn_stems(examples: DataFrame, least: int = 4, odds: float = 3.0, depth: int = 4) -> dict[str, float]:
    """Stems that mark toxic texts among rows ``text``, ``toxic``.

    Greedily those that the most texts hold, leaving out a text once ``depth`` stems explain it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            seen = Counter(), Counter()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                seen[toxic].update(stems_of(text or ""))
            names = list(seen[1]) + [s for s in seen[0] if s not in seen[1]]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in seen)], ["stem", "clean", "toxic"])

    total = dict(examples.groupBy("toxic").count().collect())
    counts = examples.mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 0.5) / (total.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (total.get(0, 0) + 1))
    marked = counts.withColumn("odds", ratio).where((F.col("toxic") >= least) & (F.col("odds") >= odds))
    weights = {r.stem: r.odds for r in marked.orderBy(F.desc("toxic"), "stem").limit(20_000).collect()}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([sorted(stems_of(t or "") & weights.keys()) for t in part.column("text").to_pylist()], pa.list_(pa.string()))], ["stems"])

    texts = [[depth, set(r[0])] for r in examples.where("toxic = 1").mapInArrow(present, "stems array<string>").collect()]
    chosen: dict[str, float] = {}
    while True:
        gain = Counter(s for _, stems in texts for s in stems)
        best = max(gain, key=lambda s: (gain[s] * weights[s], len(s), s), default=None)
        if best is None or gain[best] < least:
            return chosen
        chosen[best] = weights[best]
        for text in texts:
            if best in text[1]:
                text[0] -= 1
                text[1] = {s for s in text[1] if not (s.startswith(best) or best.startswith(s))}
        texts = [t for t in texts if t[0]]


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
    return w


#: Weights for use without labels: of all matches, threats, aimed, negated and reported ones, and the constant.
DEFAULT = np.array([1.0, 0.5, 0.5, -0.8, -0.8, -3.0])


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", examples: int = 20_000) -> tuple[dict[str, float], np.ndarray]:
    """Learn stems and weights from at most ``examples`` labelled texts (``toxic`` 0 or 1), picked by a hash of their id."""
    some = labels.where("toxic in (0, 1)").groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    some = some.orderBy(F.xxhash64("id"), "id").limit(examples)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(some), "id").select("text", "toxic")
    stems = dict.fromkeys(INSULTS, 4.0) | learn_stems(texts)
    rows = np.array([[*r.sums, r.toxic] for r in _matched(texts, stems, ["toxic"]).collect()]).reshape(-1, 6)
    both = len(np.unique(rows[:, 5])) == 2
    return stems, fit(rows[:, :5], rows[:, 5]) if both else DEFAULT


def _matched(rows: DataFrame, stems: dict[str, float], keep: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for part in slices(batches):
            sums = pa.array([grammar(t or "") for t in part.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keep), sums], [*keep, "sums"])

    return rows.mapInArrow(run, ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keep) + ", sums array<double>")


def score(docs: DataFrame, model: tuple[dict[str, float], np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column and ``score`` from 0 to 1. A null text is scored as an empty one."""
    stems, weights = model
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    total = sum((F.get("sums", F.lit(k)) * float(w) for k, w in enumerate(weights[:5])), F.lit(float(weights[5])))
    return _matched(rows, stems, ["id"]).select(F.col("id").alias(id_column), (1 / (1 + F.exp(-total))).alias("score"))


def without_toxic(docs: DataFrame, model: tuple[dict[str, float], np.ndarray], text_column: str = "text", limit: float = 0.3) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``limit``; nothing is shuffled."""
    stems, weights = model
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for part in slices(batches, text_column):
            sums = np.array([grammar(t or "") for t in part.column(text_column).to_pylist()])
            yield part.filter(pa.array(1 / (1 + np.exp(-(sums @ weights[:5] + weights[5]))) < limit))

    return docs.mapInArrow(run, schema)


def held_out(id_column: str = "doc_id", parts: int = 4, part: int = 2):
    """Whether a row is kept from training: one part in four by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned from the ``labels`` of those that are not held out."""
    docs, labels = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "labels"))
    model = learn(docs, labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
