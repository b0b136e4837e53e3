"""Product listings from stored search-result pages.

The job runs in three steps:

1. one Python pass per page (:func:`parse_pages`, ``mapInArrow``) turns the
   HTML into an array of raw card structs, so the HTML never crosses a shuffle;
2. the gap rule, position numbering and explosion into one row per card are
   array expressions on that column, with no window and no shuffle;
3. prices, ratings, sales and labels are built-in expressions.

Strict extraction fails the job on a kept card with a missing shop field, a
missing or malformed price or a non-numeric rating; lenient extraction gives
NULL instead, and :func:`listing_bad_cards` lists what strict mode would reject.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemill.functions import html_cards
from tidemill.functions.prices import (
    average_rating,
    category_label,
    last_item,
    price_fields,
    price_is_bad,
    price_rupiah,
    rating_is_bad,
    sold_is_more,
    sold_text,
)
from tidemill.operators.relational import row_index, top_k_per_group
from tidemill.session import checkpoint_root, table_path
from tidemill.sources.files import csv_export, json_export, read_csv, read_json

CARD_STRUCT = StructType(
    [StructField(f, StringType(), True) for f in html_cards.CARD_FIELDS]
    + [
        StructField("ratings", ArrayType(StringType(), False), False),
        StructField("sales", ArrayType(StringType(), False), False),
    ]
)

LISTING_COLUMNS = [
    "product_name",
    "product_full_price",
    "product_off_price",
    "product_discount",
    "shop_loc",
    "shop_name",
    "avg_rating",
    "sold",
    "sold_is_more",
    "category_name",
]
LISTING_SCHEMA = StructType(
    [
        StructField("product_name", StringType()),
        StructField("product_full_price", LongType()),
        StructField("product_off_price", LongType()),
        StructField("product_discount", LongType()),
        StructField("shop_loc", StringType()),
        StructField("shop_name", StringType()),
        StructField("avg_rating", DoubleType()),
        StructField("sold", StringType()),
        StructField("sold_is_more", IntegerType()),
        StructField("category_name", StringType()),
    ]
)
CSV_EXPORT_SCHEMA = StructType([StructField("row_index", LongType())] + LISTING_SCHEMA.fields)
EXPORT_ORDER = ("crawl_id", "category", "page_no", "page_id", "card_pos")
PAGE_KEYS = ("page_id", "crawl_id", "category", "page_no")
#: Pages whose cards a Python worker holds at once.
PAGES_AT_ONCE = 32


def read_search_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored pages table ``search_pages.parquet`` of ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, "search_pages"))


# --- Step 1: HTML to card arrays ---------------------------------------------------------------


def parse_pages(pages: DataFrame, html_col: str = "html", selectors: dict | None = None) -> DataFrame:
    """Replace the HTML column by ``cards``, the page's cards in document order.

    Select only the columns you need before calling: the Python pass is opaque
    to column pruning. Every other input column is passed through unchanged.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(html_cards)
    selectors = dict(selectors or html_cards.DEFAULT_SELECTORS)
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = StructType(keep + [StructField("cards", ArrayType(CARD_STRUCT, False), False)])
    extract = html_cards.extract_cards

    def walk(batches):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_type

        card_type = to_arrow_type(ArrayType(CARD_STRUCT, False))
        for batch in batches:
            # A batch may hold thousands of pages; only a few are unpacked at a time.
            for part in (batch.slice(k, PAGES_AT_ONCE) for k in range(0, batch.num_rows, PAGES_AT_ONCE)):
                cards = pa.array([extract(h.as_py(), selectors) for h in part.column(html_col)], type=card_type)
                columns = [part.column(f.name) for f in keep] + [cards]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in keep] + ["cards"])

    return pages.mapInArrow(walk, out_schema)


# --- Step 2: cards as rows ----------------------------------------------------------------------


def kept_card_array(cards: Column | str = "cards") -> Column:
    """The cards before the page's first card without a name element (all of them if none)."""
    cards = F.col(cards) if isinstance(cards, str) else cards
    gap = F.array_position(F.transform(cards, lambda c: c["name"].isNull()), True)
    return F.when(gap == 0, cards).otherwise(F.slice(cards, F.lit(1), (gap - 1).cast("int")))


def explode_cards(parsed: DataFrame, kept_only: bool = False) -> DataFrame:
    """One row per card with ``card_pos`` counted from 0 and the raw field columns."""
    arr = kept_card_array() if kept_only else F.col("cards")
    others = [c for c in parsed.columns if c != "cards"]
    return parsed.select(*others, F.posexplode(arr).alias("card_pos", "card")).select(
        *others, F.col("card_pos").cast("int").alias("card_pos"), "card.*"
    )


def page_cards(pages: DataFrame, keep: Sequence[str] = ("page_id", "category", "page_no"), kept_only: bool = False,
               selectors: dict | None = None) -> DataFrame:
    """Cards of stored pages, one row each, with the ``keep`` page columns."""
    return explode_cards(parse_pages(pages.select(*keep, "html"), selectors=selectors), kept_only=kept_only)


def page_cards_explode(pages: DataFrame, selectors: dict | None = None) -> DataFrame:
    """Every card of every page (before and after a gap) with its raw texts."""
    return page_cards(pages, selectors=selectors).select(
        "page_id", "category", "page_no", "card_pos", "name", "shown_price", "struck_price",
        "shop_loc", "shop_name", "ratings", "sales",
    )


# --- Step 3: clean listings ------------------------------------------------------------------------


def _reject(cards: DataFrame, **faults: Column) -> DataFrame:
    """Fail the job on a card with one of the faults. A filter runs whatever columns the query uses."""
    good = F.lit(True)
    for what, bad in faults.items():
        where = F.concat(F.lit(f"rejected card ({what}): page "), F.col("page_id").cast("string"), F.lit(" card "), F.col("card_pos").cast("string"))
        good = F.when(bad, F.raise_error(where).cast("boolean")).otherwise(good)
    return cards.filter(good)


def clean_listings(cards: DataFrame, strict: bool = True) -> DataFrame:
    """Kept cards to listing columns; the page columns of ``cards`` are passed through.

    Each price text is parsed once into its own column first, so the full
    price, reduced price and discount reuse it instead of parsing again.
    """
    cards = cards.withColumns({"__shown_p": price_rupiah("shown_price"), "__struck_p": price_rupiah("struck_price")})
    has_struck = F.col("struck_price").isNotNull()
    full = F.when(has_struck, F.col("__struck_p")).otherwise(F.col("__shown_p"))
    off = F.when(has_struck, F.col("__shown_p")).otherwise(F.lit(0).cast("bigint"))
    discount = F.when(has_struck, F.col("__struck_p") - F.col("__shown_p")).otherwise(F.lit(0).cast("bigint"))
    rating = average_rating("ratings")
    if strict:
        bad_price = (
            F.col("__shown_p").isNull()
            | (F.col("struck_price").isNotNull() & F.col("__struck_p").isNull())
        )
        missing_shop = F.col("shop_loc").isNull() | F.col("shop_name").isNull()
        cards = _reject(cards, price=bad_price, shop=missing_shop, rating=F.coalesce(rating_is_bad("ratings"), F.lit(False)))
    passthrough = [c for c in cards.columns if c not in CARD_STRUCT.fieldNames() and c != "card_pos" and not c.startswith("__")]
    return cards.select(
        *passthrough,
        "card_pos",
        F.col("name").alias("product_name"),
        full.cast("bigint").alias("product_full_price"),
        off.alias("product_off_price"),
        discount.alias("product_discount"),
        "shop_loc",
        F.col("shop_name"),
        rating.cast("double").alias("avg_rating"),
        sold_text("sales").alias("sold"),
        sold_is_more("sales").alias("sold_is_more"),
        category_label("category").alias("category_name"),
    )


def extract_listings(pages: DataFrame, strict: bool = True, keep: Sequence[str] = ("page_id", "category"),
                     selectors: dict | None = None) -> DataFrame:
    """Pages in, listings out: kept cards of every page, cleaned, with the ``keep`` page columns."""
    cols = list(dict.fromkeys(["page_id", "category", *keep]))
    return clean_listings(page_cards(pages, keep=cols, kept_only=True, selectors=selectors), strict=strict)


def listing_extract(pages: DataFrame, strict: bool = True) -> DataFrame:
    """The listing table: page_id, card_pos and the ten listing columns."""
    return extract_listings(pages, strict=strict).select("page_id", "card_pos", *LISTING_COLUMNS)


def card_prices(pages: DataFrame) -> DataFrame:
    """Price texts of each kept card with the parsed full price, reduced price and discount."""
    cards = page_cards(pages, keep=("page_id",), kept_only=True)
    full, off, discount = price_fields("shown_price", "struck_price")
    return cards.select(
        "page_id", "card_pos", "shown_price", "struck_price",
        full.alias("product_full_price"), off.alias("product_off_price"), discount.alias("product_discount"),
    )


def listing_bad_cards(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per fault of a kept card that strict extraction would reject, with the offending text."""
    return bad_cards(page_cards(pages, keep=list(dict.fromkeys(["page_id", *keep])), kept_only=True), keep)


def bad_cards(cards: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """The same for cards that are parsed already."""
    fault = lambda reason, cond, raw: F.when(cond, F.struct(F.lit(reason).alias("reason"), raw.cast("string").alias("raw")))
    faults = F.array(
        fault("no_shown_price", F.col("shown_price").isNull(), F.lit(None)),
        fault("bad_shown_price", price_is_bad("shown_price"), F.col("shown_price")),
        fault("bad_struck_price", price_is_bad("struck_price"), F.col("struck_price")),
        fault("no_shop_loc", F.col("shop_loc").isNull(), F.lit(None)),
        fault("no_shop_name", F.col("shop_name").isNull(), F.lit(None)),
        fault("bad_rating", rating_is_bad("ratings"), last_item("ratings")),
    )
    others = [c for c in dict.fromkeys(["page_id", *keep])]
    return cards.select(*others, "card_pos", F.explode(F.filter(faults, lambda x: x.isNotNull())).alias("f")).select(
        *others, "card_pos", "f.reason", "f.raw"
    )


# --- Reports on listings -------------------------------------------------------------------------


def search_page_plan(pages: DataFrame) -> DataFrame:
    """One row per (category, page_no) seen, with the url of its latest snapshot."""
    latest = pages.groupBy("category", "page_no").agg(
        F.max_by("url", F.struct("crawled_at", "page_id")).alias("url")
    )
    label = F.when(F.col("category") == 1, "Wearable Device").when(F.col("category") == 2, "Tablet") \
        .when(F.col("category") == 3, "Handphone")
    return latest.select("category", label.alias("category_name"), "page_no", "url")


def _crawl_listings(pages: DataFrame) -> DataFrame:
    return extract_listings(pages, strict=False, keep=("page_id", "crawl_id", "category", "page_no"))


def listing_category_summary(pages: DataFrame) -> DataFrame:
    """Per crawl and category: listings, discounted listings and mean full price."""
    return _crawl_listings(pages).groupBy("crawl_id", "category_name").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("product_off_price") > 0).alias("n_discounted"),
        F.avg("product_full_price").alias("mean_full_price"),
    )


def listing_shop_summary(pages: DataFrame) -> DataFrame:
    """Per exact (shop_name, shop_loc): listings, distinct products, mean shown rating, lowest full price."""
    rows = _crawl_listings(pages).filter(F.col("shop_name").isNotNull() & F.col("shop_loc").isNotNull())
    return rows.groupBy("shop_name", "shop_loc").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("product_name").alias("n_products"),
        F.avg(F.when(F.col("avg_rating") > 0, F.col("avg_rating"))).alias("mean_rating"),
        F.min("product_full_price").alias("min_full_price"),
    )


def listing_top_discounts(pages: DataFrame, k: int = 5) -> DataFrame:
    """Per crawl and category, the k listings with the largest discount amount."""
    rows = _crawl_listings(pages).filter(F.col("product_discount") > 0)
    ranked = top_k_per_group(
        rows,
        ["crawl_id", "category_name"],
        [F.col("product_discount").desc(), F.col("product_name").asc_nulls_last(), F.col("page_id"), F.col("card_pos")],
        k,
    )
    return ranked.select(
        "crawl_id", "category_name", F.col("rank").cast("int").alias("rank"), "page_id", "card_pos",
        "product_name", "product_discount",
    )


def listing_repeated_products(pages: DataFrame) -> DataFrame:
    """Products listed at least twice within one crawl and category, with the pages they appear on."""
    rows = _crawl_listings(pages).filter(F.col("product_name").isNotNull())
    return (
        rows.groupBy("crawl_id", "category_name", "product_name")
        .agg(F.count(F.lit(1)).alias("n_listings"), F.array_sort(F.collect_set("page_no")).alias("page_nos"))
        .filter(F.col("n_listings") >= 2)
    )


OFFER = ["category_name", "product_name", "shop_name", "shop_loc"]


def crawl_offers(pages: DataFrame) -> DataFrame:
    """Per crawl, each distinct offer (``OFFER``) with the lowest price shown for it."""
    cards = page_cards(pages, keep=("page_id", "crawl_id", "category"), kept_only=True)
    priced = cards.select("crawl_id", category_label("category").alias("category_name"), F.col("name").alias("product_name"), "shop_name", "shop_loc",
                          price_rupiah("shown_price").alias("price"))
    return priced.groupBy("crawl_id", *OFFER).agg(F.min("price").alias("price"))


def offer_changes(offers: DataFrame, crawls: DataFrame) -> DataFrame:
    """Offers that are ``new``, ``gone`` or changed in ``price`` since the crawl before, for every crawl but the first.

    ``crawls`` has all crawls (``crawl_id``, ``crawled_at``), so one that found
    nothing ends the offers before it. Each offer takes part in two comparisons, its own crawl's and the
    next one's, and a grouped sum of both sides finds the changes: no join, and NULLs are equal.
    """
    starts = crawls.groupBy("crawl_id").agg(F.min("crawled_at").alias("start"))
    order = row_index(starts, [F.col("start"), F.col("crawl_id")], index_col="at", size_col="n").select("crawl_id", "at", "n")
    side = lambda at, later: F.struct(at.alias("at"), F.lit(later).alias("later"))
    sides = offers.join(order, "crawl_id").select(*OFFER, "price", "n", F.explode(F.array(side(F.col("at"), True), side(F.col("at") + 1, False))).alias("s"))
    compared = sides.where("s.at > 0 AND s.at < n").groupBy(F.col("s.at").alias("at"), *OFFER).agg(
        F.max(F.when(~F.col("s.later"), F.col("price"))).alias("old_price"), F.max(F.when(F.col("s.later"), F.col("price"))).alias("new_price"),
        F.bool_or(~F.col("s.later")).alias("before"), F.bool_or("s.later").alias("now"))
    change = F.when(~F.col("before"), "new").when(~F.col("now"), "gone").when(F.col("old_price") != F.col("new_price"), "price")
    changes = compared.withColumn("change", change).where("change IS NOT NULL")
    return changes.join(order, "at").select("crawl_id", *OFFER, "change", "old_price", "new_price")


def listing_crawl_changes(pages: DataFrame) -> DataFrame:
    """What changed on offer from each crawl to the next."""
    return offer_changes(crawl_offers(pages), pages.select("crawl_id", "crawled_at"))


# --- Exports ----------------------------------------------------------------------------------


def _export_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in EXPORT_ORDER]


def export_listings_csv(listings: DataFrame, path: str, group: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """CSV export with ``row_index`` first (per ``group`` when given) and the ten listing columns."""
    order = [F.col(c).asc_nulls_last() for c in EXPORT_ORDER if c not in group]
    csv_export(listings, path, LISTING_COLUMNS, order, group=group, partition_by=partition_by)


def export_listings_json(listings: DataFrame, path: str, array_rows: int | None = None) -> None:
    """JSON export of the ten listing fields, no index."""
    json_export(listings, path, LISTING_COLUMNS, order=_export_order(), array_rows=array_rows)


def listing_export_csv(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write the lenient listing table as CSV and return the files read back."""
    export_listings_csv(_crawl_listings(pages), path)
    return read_csv(spark, path, CSV_EXPORT_SCHEMA)


def listing_export_json(spark: SparkSession, pages: DataFrame, path: str, array_rows: int | None = None) -> DataFrame:
    """Write the lenient listing table as JSON and return the files read back."""
    export_listings_json(_crawl_listings(pages), path, array_rows=array_rows)
    return read_json(spark, path, LISTING_SCHEMA).select(*LISTING_COLUMNS)


class CrawlRejected(RuntimeError):
    """Strict crawl run: some crawls had rejected cards and wrote nothing; the others were written."""

    def __init__(self, message: str, written: DataFrame):
        super().__init__(message)
        self.written = written


def listing_crawl_run(
    spark: SparkSession,
    pages: DataFrame,
    out_dir: str,
    prefix: str = "listings",
    strict: bool = True,
    stamp: int | None = None,
) -> DataFrame:
    """Per crawl: extract listings and write a CSV and a JSON export under one shared epoch stamp.

    Both exports are single distributed writes partitioned by ``crawl_id``:
    ``<out_dir>/<prefix>_<stamp>.csv/crawl_id=<id>/`` (row_index restarting at
    0 per crawl) and ``<out_dir>/<prefix>_<stamp>.json/crawl_id=<id>/``.
    In strict mode a crawl with a rejected card writes nothing and the run
    raises :class:`CrawlRejected` after the other crawls are written.
    Returns (crawl_id, n_listings) counted from the written CSV export, with 0
    for a crawl without listings.
    """
    stamp = int(time.time()) if stamp is None else stamp
    cards = page_cards(pages, keep=("page_id", "crawl_id", "category", "page_no"), kept_only=True).persist()
    listings = clean_listings(cards, strict=False)
    crawls = pages.select("crawl_id").distinct()
    rejected = None
    if strict:
        rejected = bad_cards(cards, keep=("crawl_id",)).select("crawl_id").distinct()
        listings = listings.join(rejected, "crawl_id", "left_anti")
        crawls = crawls.join(rejected, "crawl_id", "left_anti")
        stopped = [r["crawl_id"] for r in rejected.limit(20).collect()]
    base = f"{out_dir.rstrip('/')}/{prefix}_{stamp}"
    export_listings_csv(listings, f"{base}.csv", group=("crawl_id",), partition_by=("crawl_id",))
    json_export(listings, f"{base}.json", LISTING_COLUMNS, partition_by=("crawl_id",))
    schema = StructType(CSV_EXPORT_SCHEMA.fields + [StructField("crawl_id", LongType())])
    checkpoint_root(spark)
    crawls = crawls.checkpoint()
    cards.unpersist()
    counts = read_csv(spark, f"{base}.csv", schema).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n"))
    written = crawls.join(counts, "crawl_id", "left").select("crawl_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_listings"))
    if rejected is not None and stopped:
        raise CrawlRejected(f"crawls with rejected cards wrote nothing, e.g. {stopped}", written)
    return written


# --- Entry points over a folder of tables ------------------------------------------------------


def search_page_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages to collect again, from the stored pages."""
    return search_page_plan(read_search_pages(spark, source_dir))


def page_cards_explode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All cards of the stored pages."""
    return page_cards_explode(read_search_pages(spark, source_dir))


def card_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed prices of the kept cards of the stored pages."""
    return card_prices(read_search_pages(spark, source_dir))


def listing_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient listing table of the stored pages (the stored pages hold cards strict mode rejects)."""
    return listing_extract(read_search_pages(spark, source_dir), strict=False)


def listing_bad_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards of the stored pages that strict extraction rejects."""
    return listing_bad_cards(read_search_pages(spark, source_dir))


def listing_category_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category summary of the stored pages."""
    return listing_category_summary(read_search_pages(spark, source_dir))


def listing_shop_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop summary of the stored pages."""
    return listing_shop_summary(read_search_pages(spark, source_dir))


def listing_top_discounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest discounts per crawl and category of the stored pages."""
    return listing_top_discounts(read_search_pages(spark, source_dir))


def listing_repeated_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products repeated within a crawl and category of the stored pages."""
    return listing_repeated_products(read_search_pages(spark, source_dir))


def listing_crawl_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes between the crawls of the stored pages."""
    return listing_crawl_changes(read_search_pages(spark, source_dir))


def listing_export_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV export of the stored pages' listings into a fresh folder, read back."""
    from tidemill.session import scratch_path

    return listing_export_csv(spark, read_search_pages(spark, source_dir), scratch_path(spark, "listings_csv"))


def listing_export_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON export of the stored pages' listings into a fresh folder, read back."""
    from tidemill.session import scratch_path

    return listing_export_json(spark, read_search_pages(spark, source_dir), scratch_path(spark, "listings_json"))


def listing_crawl_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-crawl export job over the stored pages, lenient, into a fresh folder."""
    from tidemill.session import scratch_path

    return listing_crawl_run(spark, read_search_pages(spark, source_dir), scratch_path(spark, "crawl_run"), strict=False)
