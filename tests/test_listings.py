"""Listing extraction: HTML edge cases, price and sales rules, strict mode, exports and row numbering.

Pages here are made up for the tests: small cards in the markup of the stored result pages.
"""

from __future__ import annotations

import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text
from tidemill.functions.html_cards import extract_cards
from tidemill.functions.prices import price_rupiah, sold_is_more, sold_text
from tidemill.operators.relational import row_index
from tidemill.plans import listings as L

NAME = '<div class="prd_link-product-name css-3um8ox">{}</div>'
SHOWN = '<div class="prd_link-product-price css-h66vau">{}</div>'
STRUCK = '<div class="prd_label-product-slash-price css-xfl72w">{}</div>'
LOC = '<span class="prd_link-shop-loc css-1kdc32b flip">{}</span>'
SHOP = '<span class="prd_link-shop-name css-1kdc32b flip">{}</span>'
BLOCK = '<div class="prd_shop-rating-average-and-label css-26zmlj">{}</div>'
RATING = '<span class="prd_rating-average-text css-t70v7i">{}</span>'
SALES = '<span class="prd_label-integrity css-1sgek4h">{}</span>'


def card(name="Phone", shown="Rp1.299.000", struck=None, loc="Jakarta", shop="Toko A", blocks=(("4.5", "10 terjual"),),
         card_class="css-54k5sq"):
    parts = []
    if name is not None:
        parts.append(NAME.format(name))
    if struck is not None:
        parts.append(STRUCK.format(struck))
    if shown is not None:
        parts.append(SHOWN.format(shown))
    shop_parts = ([LOC.format(loc)] if loc is not None else []) + ([SHOP.format(shop)] if shop is not None else [])
    parts.append('<div class="x">' + "".join(shop_parts) + "</div>")
    for rating, sales in blocks:
        inner = (RATING.format(rating) if rating is not None else "") + (SALES.format(sales) if sales is not None else "")
        parts.append(BLOCK.format(inner))
    return f'<div class="{card_class}"><a href="/p?a=1&b=2">{"".join(parts)}</a></div>\n'


def page(*cards, head=""):
    return f"<!DOCTYPE html><html><head>{head}</head><body><div id='root'>{''.join(cards)}</div></body></html>"


def pages_df(spark, htmls, category=1, crawl=1):
    rows = [(i + 1, crawl, category, 1 + i % 2, f"https://shop.example.test/s?page={i}", h) for i, h in enumerate(htmls)]
    df = spark.createDataFrame(rows, "page_id bigint, crawl_id bigint, category int, page_no int, url string, html string")
    return df.withColumn("crawled_at", F.current_timestamp())


def test_walker_reads_fields_text_and_blocks():
    html = page(
        card(name="Watch &amp; Case<br>Garansi <b>Resmi</b> ", struck="Rp2jt", shown="Rp1,5jt",
             blocks=(("4.1", "5 terjual"), (None, "250+ terjual"), ("4.8", None))),
        head='<script>var t = "<div class=\\"css-54k5sq\\">' + NAME.format("Template") + '</div>";</script>',
    )
    html += "<!-- " + card(name="Hidden") + " -->"
    cards = extract_cards(html)
    assert len(cards) == 1
    c = cards[0]
    assert c["name"] == "Watch & CaseGaransi Resmi "
    assert (c["shown_price"], c["struck_price"]) == ("Rp1,5jt", "Rp2jt")
    assert (c["shop_loc"], c["shop_name"]) == ("Jakarta", "Toko A")
    assert c["ratings"] == ["4.1", "4.8"] and c["sales"] == ["5 terjual", "250+ terjual"]


def test_walker_class_matching_rules():
    extra_card = card(card_class="css-54k5sq promo")
    extra_name = card(name=None).replace('<a href="/p?a=1&b=2">', '<a><div class="prd_link-product-name css-3um8ox bold">X</div>')
    cards = extract_cards(page(extra_card, extra_name))
    assert len(cards) == 2
    assert cards[0]["name"] == "Phone"
    assert cards[1]["name"] is None  # the name element has an extra class, so it is not the name


def test_gap_cuts_the_rest_of_the_page_and_next_page_starts_afresh(spark):
    p1 = page(card(name="A"), card(name=None), card(name="C", shown="Rp900rb"))
    p2 = page(card(name=""), card(name="E", loc=None))
    p3 = page(card(name=None), card(name="G"))
    p4 = page(card(name="H"), card(name="I"), card(name=None))
    df = pages_df(spark, [p1, p2, p3, p4])
    rows = [(r["page_id"], r["card_pos"], r["product_name"]) for r in L.listing_extract(df, strict=False).collect()]
    assert sorted(rows) == [(1, 0, "A"), (2, 0, ""), (2, 1, "E"), (4, 0, "H"), (4, 1, "I")]
    assert L.page_cards_explode(df).count() == 10


def test_strict_extraction_fails_on_a_kept_bad_card_only(spark):
    after_gap = pages_df(spark, [page(card(name="A"), card(name=None), card(name="B", shown="Hubungi Penjual"))])
    assert L.listing_extract(after_gap, strict=True).count() == 1
    for bad in (card(shown="Rp900rb"), card(shown=None), card(loc=None), card(blocks=(("baru", None),))):
        with pytest.raises(Exception, match="rejected card"):
            L.listing_extract(pages_df(spark, [page(bad)]), strict=True).collect()
        with pytest.raises(Exception, match="rejected card"):
            L.listing_extract(pages_df(spark, [page(bad)]), strict=True).count()


def test_bad_cards_reasons_and_law(spark):
    htmls = [page(card(shown="Rp"), card(struck="Rp1.5x"), card(loc=None, shop=None)),
             page(card(blocks=(("4.5", None), ("n/a", None)))),
             page(card(), card(name=None), card(shown=None))]
    df = pages_df(spark, htmls)
    got = sorted((r["page_id"], r["card_pos"], r["reason"], r["raw"]) for r in L.listing_bad_cards(df).collect())
    assert got == [
        (1, 0, "bad_shown_price", "Rp"), (1, 1, "bad_struck_price", "Rp1.5x"),
        (1, 2, "no_shop_loc", None), (1, 2, "no_shop_name", None), (2, 0, "bad_rating", "n/a"),
    ]
    ok = pages_df(spark, [htmls[2]])
    assert L.listing_extract(ok, strict=True).count() == 1


PRICES = [
    ("Rp1.299.000", 1299000), ("Rp2,5jt", 2500000), ("Rp3jt", 3000000), ("Rp1,5jt - Rp2jt", 1500000),
    ("Rp1.5jt", 15000000), ("Rp4,1jt", 4100000), ("Rp100.000 - Rp200.000", 100000),
    ("Rp900.000 - Rp1,2jt", 900000), ("Rp1,5 - 2jt", 1500000), ("Rp900rb", None), ("Hubungi Penjual", None),
    ("Rp", None), (" Rp0,4jt ", 400000), ("Rp2,5jt/pcs", 2500000), ("Rp2,5/jt", None), (None, None),
]


def test_price_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICES], "t string")
    assert [r[0] for r in df.select(price_rupiah("t")).collect()] == [v for _, v in PRICES]


def test_exact_millions_for_every_one_decimal_price(spark):
    df = spark.range(1, 1000).select(F.format_string("Rp%d,%djt", F.floor(F.col("id") / 10), F.col("id") % 10).alias("t"), "id")
    bad = df.filter(price_rupiah("t") != F.col("id") * 100000).count()
    assert bad == 0


SALES_CASES = [([], "0", 0), (["5 terjual"], "5 ", 0), (["250+ terjual"], "250", 1), (["1rb+ terjual"], "1rb", 1),
               (["100+ terjual", "7 terjual"], "7 ", 1)]


def test_sales_rules(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SALES_CASES], "s array<string>")
    got = [(r[0], r[1]) for r in df.select(sold_text("s"), sold_is_more("s")).collect()]
    assert got == [(a, b) for _, a, b in SALES_CASES]


def test_discounts_and_defaults(spark):
    df = pages_df(spark, [page(card(struck="Rp1.000.000", shown="Rp800.000", blocks=()),
                               card(struck="Rp500.000", shown="Rp600.000"), card())])
    rows = L.listing_extract(df, strict=False).orderBy("card_pos").collect()
    assert [(r["product_full_price"], r["product_off_price"], r["product_discount"]) for r in rows] == [
        (1000000, 800000, 200000), (500000, 600000, -100000), (1299000, 0, 0)]
    assert (rows[0]["avg_rating"], rows[0]["sold"], rows[0]["sold_is_more"]) == (0.0, "0", 0)
    assert rows[2]["category_name"] == "Wearable Device"


def test_only_the_html_walk_runs_in_python(spark, sf001):
    df = L.listing_extract(L.read_search_pages(spark, sf001), strict=False)
    df.collect()
    text = plan_text(df)
    assert "MapInArrow" in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_row_index_matches_brute_force_with_groups_and_ties(spark):
    rows = [(g, v, i) for i, (g, v) in enumerate([(None, 3), (1, 2), (1, 2), (2, 9), (1, 1), (None, 1), (2, 1)] * 40)]
    df = spark.createDataFrame(rows, "g int, v int, i int").repartition(5)
    got = row_index(df, order=[F.col("v"), F.col("i")], group=["g"]).collect()
    expect = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expect.update({r[2]: k for k, r in enumerate(members)})
    assert {r["i"]: r["row_index"] for r in got} == expect


def test_json_export_lines_and_arrays(spark, tmp_out):
    df = pages_df(spark, [page(*[card(name=f"P{i}", loc=None if i == 2 else "L") for i in range(5)])])
    listings = L.extract_listings(df, strict=False, keep=("page_id", "crawl_id", "category", "page_no"))
    L.export_listings_json(listings, f"{tmp_out}/lines")
    # A partition without rows may leave an empty part file; every line of every part is one listing.
    lines = [ln for f in glob.glob(f"{tmp_out}/lines/part-*.json") for ln in open(f, encoding="utf-8").read().splitlines()]
    objs = [json.loads(ln) for ln in lines]
    assert len(objs) == 5 and all(set(o) == set(L.LISTING_COLUMNS) for o in objs)
    L.export_listings_json(listings, f"{tmp_out}/arrays", array_rows=2)
    files = sorted(glob.glob(f"{tmp_out}/arrays/chunk=*/part-*"))
    arrays = [json.loads(open(f, encoding="utf-8").read()) for f in files]
    assert [len(a) for a in arrays] == [2, 2, 1]
    assert [o["product_name"] for a in arrays for o in a] == [f"P{i}" for i in range(5)]
    assert arrays[1][0]["shop_loc"] is None and "shop_loc" in arrays[1][0]


def test_crawl_run_shares_one_stamp_and_strict_skips_rejected_crawls(spark, tmp_out):
    good = pages_df(spark, [page(card(), card(name="B"))], crawl=1)
    bad = pages_df(spark, [page(card(shown="Rp"))], crawl=2).withColumn("page_id", F.lit(99).cast("bigint"))
    pages = good.unionByName(bad)
    with pytest.raises(L.CrawlRejected) as err:
        L.listing_crawl_run(spark, pages, tmp_out, prefix="shop", stamp=1700000000)
    assert [(r["crawl_id"], r["n_listings"]) for r in err.value.written.collect()] == [(1, 2)]
    assert sorted(os.listdir(tmp_out)) == ["shop_1700000000.csv", "shop_1700000000.json"]
    assert not os.path.exists(f"{tmp_out}/shop_1700000000.csv/crawl_id=2")
    lenient = L.listing_crawl_run(spark, pages, f"{tmp_out}/all", strict=False)
    assert sorted((r["crawl_id"], r["n_listings"]) for r in lenient.collect()) == [(1, 2), (2, 1)]
    stamps = {name.rsplit(".", 1)[0] for name in os.listdir(f"{tmp_out}/all")}
    assert len(stamps) == 1
    path = f"{tmp_out}/all/{stamps.pop()}.json"
    assert {"crawl_id=1", "crawl_id=2"} <= set(os.listdir(path))
    assert len(spark.read.json(f"{path}/crawl_id=1").columns) == 10


def test_crawl_without_listings_is_reported_with_zero(spark, tmp_out):
    empty = pages_df(spark, ["<html><body>nothing found</body></html>"], crawl=3)
    assert [tuple(r) for r in L.listing_crawl_run(spark, empty, tmp_out).collect()] == [(3, 0)]


def test_unclosed_and_nested_cards_are_all_kept_in_order():
    name = '<div class="prd_link-product-name css-3um8ox"'
    html = f'<div class="css-54k5sq">{name}>A</div><div class="css-54k5sq">{name}>B</div></div><div class="css-54k5sq">{name}/></div>'
    assert [c["name"] for c in extract_cards(html)] == ["A", "B", ""]


def test_prices_with_other_spaces_and_long_fractions(spark):
    texts = {"Rp\u00a01.299.000": 1299000, "\u00a0Rp900.000 ": 900000, "Rp1,5 jt": 1500000, "Rp1,2345678jt": 1234567, "Rp4,1jt": 4100000, "jt": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", price_rupiah("t").alias("p")).collect()
    assert {r["t"]: r["p"] for r in rows} == texts


def test_search_page_plan_takes_latest_url(spark):
    rows = [(1, 1, 1, 1, "old", "2024-01-01 00:00:00"), (2, 2, 1, 1, "new", "2024-02-01 00:00:00"),
            (3, 2, 4, 2, "x", "2024-02-01 00:00:00")]
    df = spark.createDataFrame(rows, "page_id bigint, crawl_id bigint, category int, page_no int, url string, t string") \
        .withColumn("crawled_at", F.to_timestamp("t"))
    got = sorted(tuple(r) for r in L.search_page_plan(df).collect())
    assert got == [(1, "Wearable Device", 1, "new"), (4, None, 2, "x")]


def test_listing_reports_on_stored_pages(spark, sf001):
    pages = L.read_search_pages(spark, sf001)
    listings = L.listing_extract(pages, strict=False)
    n = listings.count()
    summary = L.listing_category_summary(pages)
    assert summary.agg(F.sum("n_listings")).first()[0] == n
    top = L.listing_top_discounts(pages).collect()
    assert all(1 <= r["rank"] <= 5 and r["product_discount"] > 0 for r in top)
    repeated = L.listing_repeated_products(pages).collect()
    assert all(r["n_listings"] >= 2 for r in repeated)


def test_row_index_is_the_same_by_broadcast_and_by_shuffle(spark):
    df = spark.range(2000).select(F.when(F.col("id") % 5 > 0, F.col("id") % 5).alias("g"), (F.col("id") * 7919 % 2000).alias("v")).repartition(6)
    for limit in (0, 10_000):
        got = row_index(df, order=[F.col("v")], group=["g"], size_col="n", broadcast_rows=limit)
        rows = sorted(map(tuple, got.select(F.coalesce("g", F.lit(0)), "v", "row_index", "n").collect()))
        assert [r[2:] for r in rows] == [(i, 400) for _ in range(5) for i in range(400)]


def test_shop_summary(spark):
    html = page(
        card(name="A", shown="Rp100", blocks=(("4.0", "1 terjual"),)),
        card(name="A", shown="Rp90", blocks=(("5.0", "1 terjual"),)),
        card(name="B", shown="Rp300", blocks=()),  # shows no rating, so it has no part in the mean
        card(name="C", shop="toko a", blocks=()),
        card(name="D", loc=None),
    )
    got = {r["shop_name"]: tuple(r)[1:] for r in L.listing_shop_summary(pages_df(spark, [html])).collect()}
    assert got == {"Toko A": ("Jakarta", 3, 2, 4.5, 90), "toko a": ("Jakarta", 1, 1, None, 1299000)}


def offer_changes_by_hand(offers: dict, starts: dict) -> set:
    """``offers`` by crawl: offer -> price."""
    order, out = sorted(starts, key=lambda c: (starts[c], c)), set()
    for before, now in zip(order, order[1:]):
        old, new = offers.get(before, {}), offers.get(now, {})
        for offer in old.keys() | new.keys():
            a, b = old.get(offer), new.get(offer)
            kind = "new" if offer not in old else "gone" if offer not in new else "price" if None not in (a, b) and a != b else None
            if kind:
                out.add((now, *offer, kind, a, b))
    return out


def test_offer_changes_between_crawls(spark):
    """Offers made up for the test, with NULLs, a crawl that found nothing and two that began together."""
    starts = {5: 10, 2: 20, 9: 20, 7: 30, 1: 40}
    a, b, c = ("Tablet", "A", "shop", None), ("Tablet", None, "shop", "X"), ("Tablet", "A", "shop", "null")
    offers = {5: {a: 100, b: None}, 2: {a: 90, b: 5, c: 7}, 9: {c: 7, b: 6}, 1: {a: 90, b: None}}
    rows = [(crawl, *offer, price) for crawl, found in offers.items() for offer, price in found.items()]
    schema = "crawl_id bigint, category_name string, product_name string, shop_name string, shop_loc string, price bigint"
    crawls = spark.createDataFrame([(k, t) for k, t in starts.items()] * 2, "crawl_id bigint, crawled_at bigint")
    got = L.offer_changes(spark.createDataFrame(rows, schema), crawls).collect()
    assert {tuple(r) for r in got} == offer_changes_by_hand(offers, starts) and len(got) == 8
    assert L.offer_changes(spark.createDataFrame([], schema), crawls.limit(0)).count() == 0


def test_crawl_changes_of_the_stored_pages(spark, sf0001):
    pages = L.read_search_pages(spark, sf0001)
    starts = {r.crawl_id: r.t for r in pages.groupBy("crawl_id").agg(F.min("crawled_at").alias("t")).collect()}
    offers = {}
    cards = L.page_cards(pages, keep=("page_id", "crawl_id", "category"), kept_only=True)
    for r in cards.select("crawl_id", L.category_label("category").alias("c"), "name", "shop_name", "shop_loc", L.price_rupiah("shown_price").alias("p")).collect():
        found, offer = offers.setdefault(r.crawl_id, {}), tuple(r[1:5])
        found[offer] = min((x for x in (found.get(offer), r.p) if x is not None), default=None)
    got = L.listing_crawl_changes(pages).collect()
    assert {tuple(r) for r in got} == offer_changes_by_hand(offers, starts)


def test_pages_read_the_same_with_and_without_the_standard_parser(spark, sf0001, monkeypatch):
    """Pieces of stored pages, some damaged on purpose: the quick reader must agree with the standard library's parser or leave them to it."""
    pages = [r.html for r in L.read_search_pages(spark, sf0001).select("html").limit(8).collect() if len(r.html) > 9000]
    draw = random.Random(4)
    odd = ["<", ">", "</div>", "<div>", "<script>", "</script>", "<!--", "-->", "&lt", '"', "'", "<br/>", "<span/>", "<title>", "<b class='x'>", "<p class=a>", "--!>",
           '<DIV CLASS="css-54k5sq">']
    pieces = list(pages)
    for _ in range(500):
        page = draw.choice(pages)
        start = draw.randrange(len(page) - 3000)
        piece = page[start : start + 3000]
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(piece))
            piece = piece[:at] + draw.choice(odd) + piece[at + draw.choice([0, 1, 5]) :]
        pieces.append(piece)
    quick = [extract_cards(p) for p in pieces]
    monkeypatch.setattr("tidemill.functions.html_cards._CardParser.read_plain", lambda *_: False)
    assert quick == [extract_cards(p) for p in pieces] and sum(map(len, quick)) > 100
