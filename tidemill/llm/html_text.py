"""Main text of web pages by consensus of each host's pages.

Every page is read once into text blocks, each under the path of the
containers around it (tags with their classes, numbers made alike). A page's
containers are scored by the text they hold outside links, and the page votes for the
smallest one that holds nearly all of it. Spark counts the votes of a
host, and the winning path picks the blocks of all its pages. A page without
that path goes by its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.texts import slices
from tidemill.operators.relational import join_uneven
from tidemill.session import table_path

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""", re.S | re.I)
NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements that begin a container on a page's path.
CONTAINERS = {"html", "body", "div", "article", "main", "section", "table", "tbody", "tr", "td", "th", "center", "figure", "details"}
#: Elements that are never part of the main text.
LEFT_OUT = {"nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "head"}
#: Elements without an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stay within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Words in a class, id or role that mark menus, notices, adverts, sidebars, reader comments and the like.
ASIDE = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|newsletter|subscri\w+|paywall|sidebar|side|menu|nav\w*"
    r"|breadcrumbs?|footer|header|masthead|comments?|disqus|repl(?:y|ies)|respond|share|sharing|social|related|recommend\w*|popup|modal|overlay|widget"
    r"|search|login|signup|pagination|pager|toolbar|complementary|contentinfo|hidden")
#: Words that stand beside these in a name without changing what it means: "site-header", but not "social-policy".
BESIDE = set(
    "site main top bottom left right center box wrap wrapper container bar list section inner outer block area link links button buttons btn icon icons post posts "
    "article articles story stories news content item items panel row col column slot unit form field text title label group primary secondary global page sub "
    "mobile desktop sticky fixed floating inline js css has is with no the and for user users reader readers media more us all new entry body region module "
    "component tags tag card cards feed zone space holder frame home blog small large big full first last".split())
#: Those of reader comments, which may be longer than the text they are about.
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies)|respond)(?:$|[\s_-])", re.I)


@lru_cache(maxsize=10_000)
def speaks_of_aside(value: str) -> bool:
    """Whether one of the names in a class, id or role is made of such words alone."""
    for name in value.lower().split():
        words = [w for w in re.split(r"[\d_-]+", name) if len(w) > 1]
        marks = [bool(ASIDE.fullmatch(w)) for w in words]
        if any(marks) and all(mark or w in BESIDE for mark, w in zip(marks, words)):
            return True
    return False


@dataclass
class Named:
    """A form, or an element whose class, id or role speaks of a menu, sidebar or the like, and what it holds."""

    outer: int  # the place in the page's list of the next such element around it; -1 if there is none
    readers: bool
    prose: bool | None  # whether it can be the text by its size alone: a form once it holds a paragraph, a search or login form (None) never
    main: bool = False
    lead: bool = False  # the page's first article element or first main heading
    size: int = 0  # characters outside links
    kept: bool = False


def _attributes(text: str) -> tuple[str, bool, str]:
    """Class words as they go into a path, whether the element is hidden, and the names that speak for setting it aside."""
    label, hidden, names = "", False, ""
    for name, *values in NAMED.findall(text):
        value, name = next(filter(None, values), ""), name.lower()
        hidden = hidden or name == "hidden" or (name == "aria-hidden" and value.lower() == "true")
        if name in ("class", "id", "role") and speaks_of_aside(value):
            names += f" {value}"
        if name == "class":
            label = "." + ".".join(re.sub(r"\d+", "0", value.replace(">", "")).split())
    return label, hidden, names


def _without_asides(blocks: list[tuple[str, str, int, int]], named: list[Named]) -> list[tuple[str, str, int]]:
    """The blocks outside named elements, and those in elements that wrap the main text whatever their name says.

    Such a wrapper holds the main element, or half of the text with an article
    or first heading, or nearly all text. Reader comments do not count as text here.
    """
    total = 0
    for _, text, linked, k in blocks:
        total += len(text) - linked
        if k >= 0:
            named[k].size += len(text) - linked
    total -= sum(x.size for x in named if x.readers and not (x.main or x.lead))
    for x in reversed(named):  # inner elements come after those around them
        x.kept = x.main or (x.lead and 2 * x.size >= total) or (x.prose and not x.readers and x.size > 0 and x.size >= 0.8 * total)
        if x.outer >= 0:
            outer = named[x.outer]
            outer.main |= x.main
            outer.prose = bool(x.prose) if outer.prose is False else outer.prose
            outer.lead |= x.lead and x.kept
            outer.size += 0 if x.readers and not x.kept else x.size
    for x in named:
        x.kept = x.kept and (x.outer < 0 or named[x.outer].kept)
    return [(path, text, linked) for path, text, linked, k in blocks if k < 0 or named[k].kept]


def blocks_of(html: str) -> list[tuple[str, str, int]]:
    """The page's text blocks in order: container path, text, and characters of it in links."""
    out, stack, pieces, named = [], [], [], []  # of the stack: tag, path, set aside, in a link, innermost named element
    path, aside, linked, inner, in_links, at, led = "", False, False, -1, 0, 0, set()

    def close() -> None:
        nonlocal in_links
        if pieces and (text := " ".join("".join(pieces).split())):
            out.append((path, text, min(in_links, len(text)), inner))
        pieces.clear()
        in_links = 0

    def back_to(depth: int) -> None:
        nonlocal path, aside, linked, inner
        del stack[depth:]
        path, aside, linked, inner = stack[-1][1:] if stack else ("", False, False, -1)

    for mark in MARKUP.finditer(html):
        if mark.start() > at and not aside:
            piece = html[at : mark.start()]
            pieces.append(unescape(piece) if "&" in piece else piece)
            in_links += linked * len(piece)
        at, tag = mark.end(), mark[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            close()
        if mark[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    back_to(depth)
                    break
                if tag in INLINE and stack[depth][0] not in INLINE:
                    break
        elif tag not in EMPTY:
            if tag not in INLINE:  # a new block ends an open paragraph, and one list item the last
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == "p" or stack[depth][0] == tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                        back_to(depth)
                        break
                    if stack[depth][0] not in INLINE:
                        break
            label, hidden, names = _attributes(mark[4]) if mark[4] else ("", False, "")
            if tag in CONTAINERS:
                path = f"{path}>{tag}{label}"
            off = hidden or (names and tag in INLINE)
            aside, linked = aside or tag in LEFT_OUT or bool(off and tag not in ("html", "body")), linked or tag == "a"
            if not aside and tag not in ("html", "body"):
                if names or tag == "form":
                    named.append(Named(inner, bool(READERS.search(names)), tag != "form" or (None if names else False)))
                    inner = len(named) - 1
                lead = tag in ("article", "h1") and tag not in led and not READERS.search(names)
                if lead:
                    led.add(tag)
                if inner >= 0:
                    if tag == "p" and named[inner].prose is False:
                        named[inner].prose = True
                    named[inner].main |= tag == "main"
                    named[inner].lead |= lead
            stack.append((tag, path, aside, linked, inner))
    if at < len(html) and not aside:
        pieces.append(unescape(html[at:].split("<", 1)[0] if re.match(r"[^<]*<[a-zA-Z/!][^>]*\Z", html[at:]) else html[at:]))
    close()
    return _without_asides(out, named)


def vote(blocks: list[tuple[str, str, int]], most: float = 0.9) -> str:
    """The path of the main text: an article or main element, or else the deepest container that leaves none of it out.

    The search starts at the deepest container with nearly all text outside
    links. Titles and leads often stand beside it, so the containers around it
    are taken for as long as they add text; the body only if it holds text itself.
    """
    scores: Counter = Counter()
    own: Counter = Counter()
    for path, text, linked in blocks:
        steps = path.split(">")
        own[path] += len(text) - linked
        for depth in range(1, len(steps) + 1):
            scores[">".join(steps[:depth])] += len(text) - linked
    top = max(scores.values(), default=0)
    best = max((p for p, s in scores.items() if s >= most * top), key=lambda p: (p.count(">"), scores[p], p), default="")
    whole = re.match(r".*?>(?:article|main)[^>]*", best)
    if whole:
        return whole[0]
    around = best
    while ">" in around:
        around = around.rpartition(">")[0]
        page = around.rpartition(">")[2].partition(".")[0] in ("", "html", "body")
        if scores[around] > scores[best] and (own[around] or not page):
            best = around
    return best


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per input row: the id and url columns and ``text``, the blocks of the host's main container joined by one space.

    A page that is null, empty or without text gives an empty text. Pages
    without a host in their url vote together. Repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column).cast("string"), F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).cast("string").alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            found = [blocks_of(h or "") for h in part.column("html").to_pylist()]
            columns = [pa.array([[b[k] for b in page] for page in found], pa.list_(pa.string())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("id", "url", "host")), *columns, pa.array(map(vote, found), pa.string())],
                ["id", "url", "host", "paths", "texts", "own"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    read_pages = rows.mapInArrow(read, f"id {kinds['id']}, url {kinds['url']}, host string, paths array<string>, texts array<string>, own string")
    votes = read_pages.where("own <> ''").groupBy("host", "own").count()
    won = votes.groupBy("host").agg(F.max_by("own", F.struct("count", "own")).alias("won"))

    inside = lambda path, top: (path == top) | path.startswith(F.concat(top, F.lit(">")))
    path = F.when(F.exists("paths", lambda p: inside(p, F.col("won"))), F.col("won")).otherwise(F.col("own"))
    blocks = F.filter(F.arrays_zip("paths", "texts"), lambda b: inside(b["paths"], F.col("path")))
    joined = join_uneven(read_pages, won, "host", ["id"], "left").withColumn("path", path)
    return joined.select(F.col("id").alias(id_column), F.col("url").alias(url_column), F.array_join(blocks["texts"], " ").alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length for every row of the ``pages`` table."""
    return main_text(spark.read.parquet(table_path(source_dir, "pages"))).withColumn("n_chars", F.length("text").cast("long"))
