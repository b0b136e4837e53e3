"""Secret scans in Spark's own functions: fixed forms of credentials, and random-looking strings.

Three patterns find credentials by their form. Beyond them, two character
Markov models, one of random strings and one of ordinary identifiers, are
counted from labelled samples of strings, and a string counts as a secret when
the first model explains it much better than the second. Both models are
tables of character pairs whose size the alphabet bounds, so they reach the
scan as one literal array, and the scan reads each text once without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import table_path

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Same finds as any run of the characters, kept from this length on: such a run is matched as a whole or not at all.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings that the models judge: long enough to tell, with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
#: Ordinary identifiers to learn from: words and names of some length, as any text has them.
ORDINARY = r"(?<![A-Za-z0-9+/_-])[A-Za-z][A-Za-z0-9_-]{5,}+"

#: Characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
KINDS = ["assign", "access", "hex", "random"]
SPAN = "struct<start:int,kind:int,end:int>"


def _found(text: Column, pattern: str, kind: int, keep: int = 0, accept: Callable[[Column], Column] | None = None) -> Column:
    """Spans, in code points, of the leftmost matches that do not overlap.

    Their places follow from the lengths of the matches and of what lies
    between them. ``keep``: least length of the pattern's second group.
    """
    none = F.array().cast(f"array<{SPAN}>")
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if keep else whole
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), value.alias("value"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        good = x["match"].isNotNull() & (F.length(x["value"]) >= keep)
        if accept:
            good = good & accept(x["match"])
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, start, step, lambda s: s["spans"])).otherwise(none)


def find_base(text: Column) -> Column:
    """Spans of the three fixed forms, by start, then kind."""
    return F.array_sort(F.concat(_found(text, ASSIGN, 0, keep=8), _found(text, ACCESS, 1), _found(text, HEX, 2)))


def _pairs(string: Column) -> Column:
    """The string's neighbouring characters, each pair as one index into a model's table."""
    places = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    n = F.greatest(F.length(string) - 1, F.lit(0))
    return F.zip_with(F.slice(places, 1, n), F.slice(places, 2, n), lambda a, b: a * (len(ALPHABET) + 1) + b)


def train(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from two labelled samples in a ``string`` column.

    Each model gives the next character's probability after the last one, with
    half a count added to every pair, so empty samples give a table of zeros.
    """
    size = len(ALPHABET) + 1
    both = random.select("string", F.lit(1).alias("label")).union(ordinary.select("string", F.lit(0)))
    counts = [[0.5] * size * size for _ in range(2)]
    for label, pair, n in both.select("label", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy("label", "pair").count().collect():
        counts[label][pair] += n
    odds = []
    for at in range(size * size):
        row = at // size * size
        given = [math.log(c[at] / sum(c[row : row + size])) for c in counts]
        odds.append(round(given[1] - given[0], 4))
    return odds


def find_random(text: Column, odds: list[float], least: float = 0.5) -> Column:
    """Spans of strings whose mean log-likelihood ratio per character pair is at least ``least``."""
    table = F.array(*map(F.lit, odds))
    ratio = lambda s: F.aggregate(_pairs(s), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.length(s) - 1)
    return _found(text, CANDIDATE, 3, accept=lambda s: ratio(s) >= least)


def find_secrets(text: Column, odds: list[float]) -> Column:
    """All spans by start, then kind: those of the fixed forms, and random strings that overlap none of them."""
    base = find_base(text)
    free = F.filter(find_random(text, odds), lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return F.array_sort(F.concat(base, free))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by the mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        kept = F.concat(state["out"], F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], kept).otherwise(state["out"]).alias("out"),
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text)))))


def _joined(spans: Column) -> Column:
    name = lambda kind: F.get(F.array(*map(F.lit, KINDS)), kind)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def samples(docs: DataFrame, text_column: str = "text", documents: int = 2000, longest: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """Labelled strings to train on: random ones made from digests, and the names that some documents hold.

    ``documents`` bounds how many texts, of at most ``longest`` characters, are
    taken; a hash of the text picks them, so the choice repeats.
    """
    text = F.col(text_column).cast("string")
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("mark")).where(F.length("text") <= longest)
    last = texts.select("mark").distinct().orderBy("mark").limit(documents).agg(F.max("mark")).first()[0]
    some = texts.where(F.col("mark") <= F.lit(last)).groupBy("mark").agg(F.first("text").alias("text"))
    ordinary = some.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("string"))
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    made = docs.sparkSession.range(20_000).select(
        F.when(F.col("id") % 3 == 0, F.lower(F.hex(digest))).otherwise(F.translate(F.base64(digest), "=", "")).alias("string"))
    return made, ordinary.where(~F.col("string").rlike(f"^(?:{HEX}|{ACCESS})$"))


def scan(docs: DataFrame, odds: list[float], text_column: str = "text") -> DataFrame:
    """Add ``secrets``, an array of spans (start, kind, end), to every row. A null text counts as empty."""
    return docs.withColumn("secrets", find_secrets(F.coalesce(F.col(text_column).cast("string"), F.lit("")), odds))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: counts of each fixed form, a digest of their spans, and all spans."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    odds = train(*samples(docs))
    found = scan(docs, odds).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"),
    )
