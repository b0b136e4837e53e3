"""Manifest, exact copies and phrases against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemill.llm import exact_copies, manifest, phrases

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, pos int, digest string, phrase string, size int"
EXTRA = ("t", 1, "d", "p", 2)


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


# --- manifest ---------------------------------------------------------------------------------------


def leaf(values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and per node the siblings on its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for way, k in zip(ways, at):
            way += runs[k // 16][: k % 16] + runs[k // 16][k % 16 + 1 :]
        nodes, at = [h("".join(r)) for r in runs], [k // 16 for k in at]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 16, "é": 17, "b": 5000, "": 1}, {f"s{k}": 2 for k in range(40)}])
def test_manifest_equals_brute_force(spark, sizes):
    rows, number = [], iter(range(10**6))
    for source, n in sizes.items():
        rows += [(next(number) if k else None, None if k % 7 == 3 else f"Text {k} ü", "en", source, k, *EXTRA) for k in range(n)]
    random.Random(3).shuffle(rows)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    done = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), columns, carry=["doc_id", "source", "tree"])
    found = {(r.source, r.doc_id): r for r in done.withColumn("folded", manifest.fold(F.col("leaf"), F.col("witness"))).collect()}
    by_source = defaultdict(list)
    for r in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        by_source[r[3]].append((r[0], leaf((r[0], r[3], r[2], r[4], r[1]))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: climb([d for _, d in by_source[s]]) for s in names}
    root, upper = climb([inner[s][0] for s in names])
    assert len(found) == len(rows)
    for s, above in zip(names, upper):
        for (id, digest), way in zip(by_source[s], inner[s][1]):
            r = found[s, id]
            assert (r.leaf, r.subroot, r.root, r.folded, r.tree) == (digest, inner[s][0], root, root, "t")
            assert "".join(x.before + x.after for x in r.witness) == "".join(way + above)


def test_manifest_of_repeated_ids_and_no_rows(spark):
    rows = [(k % 3, f"t{k % 5}", "en", "s", 1, *EXTRA) for k in range(40)]
    roots = {spark_rows.select("root").distinct().first().root for spark_rows in (
        manifest.manifest(spark.createDataFrame(r, SCHEMA).repartition(n), ["doc_id", "text"]) for r, n in ((rows, 2), (rows[::-1], 3)))}
    assert len(roots) == 1
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), ["doc_id", "text"]).count() == 0


# --- exact copies -----------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def copied(spark):
    draw = random.Random(5)
    texts = ["", None, "a", "ab", "abc", "abd", "é", "x" * 300_000, "x" * 300_000 + "y", "漢字", "漢 字"] + [f"{draw.random()}" * 9 for _ in range(60)]
    rows = [(k, draw.choice(texts)) for k in range(300)] + [(k, "hot") for k in range(300, 500)] + [(None, "a"), (None, "null only"), (None, "null only")]
    rows += [(600, "same row")] * 3
    return rows, spark.createDataFrame([(k, t, "en", "s", 1, *EXTRA) for k, t in rows], SCHEMA).repartition(6)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_equal_brute_force(copied, keep):
    rows, docs = copied
    groups = defaultdict(list)
    for k, t in rows:
        groups[t or ""].append(k)
    best = {"smallest": min, "largest": max}[keep]
    owner = {t: best((k for k in ids if k is not None), default=None) for t, ids in groups.items()}
    expected = Counter((k, owner[t or ""], len(groups[t or ""]), k == owner[t or ""], h(t or "")) for k, t in rows)
    found = exact_copies.exact_groups(docs, keep=keep)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found.collect()) == expected
    left = exact_copies.without_copies(docs, keep=keep)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in left.collect()) == Counter((owner[t], t) for t in groups)


def test_copies_with_subtrees_on_disk(copied):
    _, docs = copied
    small = exact_copies.copies(docs, trie_bytes=2000)
    assert sorted(small.collect()) == sorted(exact_copies.copies(docs).collect())
    trie = exact_copies.TextTrie(100)
    texts = [f"{k % 7}{k % 3}".encode() * (k % 11) for k in range(200)]
    for t in texts:
        trie.add(t, ("", (True, 0), 1, 1))
        while trie.full():
            trie.write_largest()
    assert len(trie.runs) > 3
    assert [(t, g[2]) for t, g in trie.groups()] == sorted(Counter(texts).items())


def test_copies_of_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_copies.exact_groups(none).count() == exact_copies.without_copies(none).count() == 0


# --- phrases ----------------------------------------------------------------------------------------


def brute_phrases(rows, longest: int, least: int, absorb: int) -> dict:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = {}
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        kept = []
        for p, a in often.items():
            if not (p in inside and 100 * inside[p] >= absorb * a):
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept), 1):
            out[lang, rank] = (p.decode(), -a, left, right, totals[lang], -score)
    return out


@pytest.mark.parametrize("longest,absorb,top", [(5, 100, None), (4, 60, 7), (2, 100, None)])
def test_collocations_equal_brute_force(spark, longest, absorb, top):
    draw = random.Random(11)
    words = ["The", "of", "new", "York", "été", "漢字", "x\x1cy", " ", "a-b", "rare", "city"]
    rows = []
    for k in range(400):
        text = "".join(draw.choice(words if draw.random() < 0.9 else [f"w{k}"]) + draw.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(draw.randint(0, 40)))
        rows.append((draw.choice(["en", "en", "fr", None]), text + draw.choice(["", "the city of new york", "New York City!", "no no no no no"])))
    rows += [("en", None), ("en", ""), (None, "?!"), ("de", "one"), ("en", "long " * 3000), *[("fr", "again and again")] * 9]
    docs = spark.createDataFrame([(k, t, g, "s", 1, *EXTRA) for k, (g, t) in enumerate(rows)], SCHEMA).repartition(4)
    expected = {k: v for k, v in brute_phrases(rows, longest, 6, absorb).items() if top is None or k[1] <= top}
    found = phrases.collocations(docs, longest=longest, least=6, absorb=absorb, top=top)
    assert {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found.collect()} == expected
    assert len(expected) > 10


def test_collocations_of_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrase_trie_bursts_and_gives_subtrees_whole(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER", 3)
    draw, trie, expected = random.Random(2), phrases.PhraseTrie(), Counter()
    for _ in range(3000):
        phrase = tuple(draw.choices(range(6), weights=[9, 5, 3, 2, 1, 1], k=draw.randint(1, 5)))
        trie.add(phrase, 2)
        expected[phrase] += 2
    assert trie.held == len(expected)
    first = list(trie.take(trie.held // 2))
    assert all(len({p[0] for p, _ in part}) == 1 for part in first) and len(first) < 6
    rest = list(trie.take(0))
    assert {p: n for part in first + rest for p, n in part} == expected and trie.held == 0
