"""Rating tables: typed reading, attributes, audits, statistics and training features.

One movie may carry a tenth of all ratings, so nothing here gathers a movie's
rating rows in one task: per-movie figures are partial aggregates (map-side
combine), and joins of ratings with per-movie tables deal each movie's rows over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidemill.functions.numbers import strip_space
from tidemill.operators.relational import join_uneven, stack, top_k_per_group
from tidemill.session import table_path
from tidemill.sources.files import read_csv

RATINGS_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)
TAGS_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("tag", StringType()),
        StructField("timestamp", LongType()),
    ]
)
MOVIES_SCHEMA = StructType(
    [StructField("movieId", LongType()), StructField("title", StringType()), StructField("genres", StringType())]
)
LINKS_SCHEMA = StructType(
    [StructField("movieId", LongType()), StructField("imdbId", StringType()), StructField("tmdbId", LongType())]
)
SCHEMAS = {"ratings": RATINGS_SCHEMA, "tags": TAGS_SCHEMA, "movies": MOVIES_SCHEMA, "links": LINKS_SCHEMA}

# The genre names the rating data documents, and the marker of a movie without genres.
KNOWN_GENRES = (
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
    "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)
NO_GENRES = "(no genres listed)"
# Ratings run from 0.5 to 5.0 in half steps.
RATING_SCALE = tuple(x / 2 for x in range(1, 11))
# Site roots of the three movie pages, as the rating data documents them.
CATALOG_ROOT = "https://movielens.org"
IMDB_ROOT = "http://www.imdb.com"
TMDB_ROOT = "https://www.themoviedb.org"

# Stored table names in a folder of tables.
STORED = {"ratings": "movie_ratings", "tags": "movie_tags", "movies": "movies", "links": "movie_links"}


def read_rating_table(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """One of ``ratings``, ``tags``, ``movies`` or ``links`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(source_dir, STORED[kind]))


def read_rating_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One rating-data CSV file (header, double-quote quoting, UTF-8) under its declared schema."""
    return read_csv(spark, path, SCHEMAS[kind])


def epoch_to_timestamp(c: Column | str) -> Column:
    """UTC epoch seconds to a timestamp."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


# --- Catalog attributes ----------------------------------------------------------------------------


def release_year(title: Column | str) -> Column:
    """The year of a ``(dddd)`` that ends the title (trailing space ignored), else NULL."""
    title = F.col(title) if isinstance(title, str) else title
    return F.regexp_extract(strip_space(title), r"\(([0-9]{4})\)$", 1).try_cast("int")


def genre_list(genres: Column | str) -> Column:
    """Pipe-separated genres as an array, empty items dropped; the no-genre marker gives an empty array."""
    genres = F.col(genres) if isinstance(genres, str) else genres
    items = F.filter(F.split(genres, r"\|"), lambda g: g != "")
    return F.when(genres == NO_GENRES, F.array().cast("array<string>")).otherwise(items)


def movie_attributes(movies: DataFrame) -> DataFrame:
    """Movies with ``release_year`` and ``genre_list``."""
    return movies.select(
        "movieId", "title", "genres", release_year("title").alias("release_year"), genre_list("genres").alias("genre_list")
    )


def movie_link_urls(links: DataFrame, catalog_root: str = CATALOG_ROOT, imdb_root: str = IMDB_ROOT,
                    tmdb_root: str = TMDB_ROOT) -> DataFrame:
    """The three external page addresses of each movie (imdb ids kept as stored, leading zeros included)."""
    return links.select(
        "movieId",
        F.concat(F.lit(f"{catalog_root}/movies/"), F.col("movieId").cast("string")).alias("catalog_url"),
        F.concat(F.lit(f"{imdb_root}/title/tt"), F.col("imdbId"), F.lit("/")).alias("imdb_url"),
        F.concat(F.lit(f"{tmdb_root}/movie/"), F.col("tmdbId").cast("string")).alias("tmdb_url"),
    )


# --- Enrichment and audit --------------------------------------------------------------------------


def ratings_enrich(ratings: DataFrame, movies: DataFrame, links: DataFrame, tags: DataFrame) -> DataFrame:
    """Every rating row (repeats kept) with its movie, link and the user's own tags for the movie.

    Tags are reduced to one row per (userId, movieId) before the join, so the
    join cannot multiply rating rows. Movies and links are joined first, so
    ratings meet the catalog once.
    """
    user_tags = (
        tags.filter(F.col("tag").isNotNull())
        .groupBy("userId", "movieId")
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )
    catalog = movies.select("movieId", "title", "genres").join(links.select("movieId", "imdbId", "tmdbId"), "movieId", "full")
    tagged = ratings.join(user_tags, ["userId", "movieId"], "left")
    return (
        join_uneven(tagged, catalog, "movieId", deal_by=["userId"], how="left")
        .select(
            "userId", "movieId", "rating", "timestamp",
            epoch_to_timestamp("timestamp").alias("rated_at"),
            "title", "genres", "imdbId", "tmdbId",
            F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        )
    )


def _rule(name: str, df: DataFrame, count: Column) -> DataFrame:
    return df.agg(count.alias("violations")).select(F.lit(name).alias("rule"), F.col("violations").cast("bigint"))


def rating_tables_audit(ratings: DataFrame, tags: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """One row per documented rule with its number of breaches (0 when none)."""
    catalog = movies.select("movieId")
    on_scale = F.col("rating").isin(*RATING_SCALE)
    pairs = ratings.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n"))
    # One row per pair already, so distinct movies per user need no second pass over the ratings.
    users = pairs.groupBy("userId").agg(F.count("movieId").alias("m"))
    # Counted before the joins: each map task sends one row per movie, so a
    # movie holding a large share of all ratings does not land whole in one task.
    rated, tagged = (rows.groupBy("movieId").agg(F.count(F.lit(1)).alias("n")) for rows in (ratings, tags))
    used = rated.select("movieId").unionByName(tagged.select("movieId"))
    attrs = movie_attributes(movies)
    known = F.array(*[F.lit(g) for g in (*KNOWN_GENRES, NO_GENRES)])
    unknown_genre = (F.size(F.array_except(F.col("genre_list"), known)) > 0) | (
        F.array_contains(F.col("genre_list"), NO_GENRES) & (F.size("genre_list") > 1)
    )
    parts = [
        _rule("rating_off_scale", ratings, F.count_if(F.col("rating").isNull() | ~on_scale)),
        _rule("rating_unknown_movie", rated.join(catalog, "movieId", "left_anti"), F.coalesce(F.sum("n"), F.lit(0))),
        _rule("tag_unknown_movie", tagged.join(catalog, "movieId", "left_anti"), F.coalesce(F.sum("n"), F.lit(0))),
        _rule("duplicate_rating", pairs, F.coalesce(F.sum(F.col("n") - 1), F.lit(0))),
        _rule("user_under_20", users, F.count_if(F.col("m") < 20)),
        _rule("movie_unused", catalog.join(used, "movieId", "left_anti"), F.count(F.lit(1))),
        _rule("movie_without_link", catalog.join(links.select("movieId"), "movieId", "left_anti"), F.count(F.lit(1))),
        _rule("title_without_year", attrs, F.count_if(F.col("release_year").isNull())),
        _rule("genre_unknown", attrs, F.count_if(F.coalesce(unknown_genre, F.lit(False)))),
    ]
    return stack(parts)


# --- Statistics ---------------------------------------------------------------------------------


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last rating time."""
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movieId").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        epoch_to_timestamp(F.min("timestamp")).alias("first_rated"),
        epoch_to_timestamp(F.max("timestamp")).alias("last_rated"),
    )


def _movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per movie partial sums, so callers combine ratings without regrouping raw rows."""
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("sum_rating"),
        F.max("timestamp").alias("last_ts"),
    )


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalog movie: ratings, distinct raters, mean rating and last rating time."""
    per_movie = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("userId").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.max("timestamp").alias("last_ts"),
    )
    return movies.select("movieId", "title").join(per_movie, "movieId", "left").select(
        "movieId", "title",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "mean_rating",
        epoch_to_timestamp("last_ts").alias("last_rated"),
    )


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalog genre: movies carrying it, their ratings and the mean rating.

    Ratings are first reduced to one row per movie, then joined to the
    (movie, genre) pairs, so no rating row is copied per genre.
    """
    movie_genres = movie_attributes(movies).select("movieId", F.explode(F.array_distinct("genre_list")).alias("genre"))
    totals = _movie_rating_totals(ratings)
    joined = movie_genres.join(totals, "movieId", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_rated")).alias("mean_rating"),
    )


def user_genre_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and catalog genre: the user's latest ratings of movies carrying it, and their mean.

    A content feature for the recommender. Ratings are reduced to the latest
    per (user, movie) first, and each movie's genres are de-duplicated, so a
    rating counts once per genre of its movie. Ratings of movies missing from
    the catalog have no genre and are left out.
    """
    latest = latest_ratings(ratings).select("userId", "movieId", "rating")
    movie_genres = movie_attributes(movies).select("movieId", F.explode(F.array_distinct("genre_list")).alias("genre"))
    return join_uneven(latest, movie_genres, "movieId", deal_by=["userId"]).groupBy("userId", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


# --- Training features ---------------------------------------------------------------------------


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (userId, movieId): the rating of the latest timestamp, ties to the larger rating.

    The winner is kept as one struct, so every use of this table plans the
    same aggregate whatever columns it reads, and Spark reuses one shuffle.
    """
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("userId", "movieId")
        .agg(F.max(F.struct("timestamp", "rating")).alias("__w"))
        .select("userId", "movieId", F.col("__w.rating").alias("rating"), F.col("__w.timestamp").alias("timestamp"))
    )


def rating_features(ratings: DataFrame) -> DataFrame:
    """Latest rating per pair with the user's and the movie's pair counts and mean ratings.

    Both keys are required up front (the inner joins drop NULL keys anyway), so
    the three uses of the latest pairs plan the same scan and aggregate, and
    the shuffle of the rating table runs once and is reused.
    """
    keyed = ratings.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    latest = latest_ratings(keyed)
    users = latest.groupBy("userId").agg(F.count(F.lit(1)).alias("user_n"), F.avg("rating").alias("user_mean"))
    items = latest.groupBy("movieId").agg(F.count(F.lit(1)).alias("movie_n"), F.avg("rating").alias("movie_mean"))
    return join_uneven(latest.join(users, "userId"), items, "movieId", deal_by=["userId"]).select(
        "userId", "movieId", "rating", "timestamp", "user_n", "user_mean", "movie_n", "movie_mean"
    )


def normalise_tag(tag: Column | str) -> Column:
    """Trim white space and lower-case by Unicode rules; other differences (width, dashes) stay."""
    tag = F.col(tag) if isinstance(tag, str) else tag
    return F.lower(F.regexp_replace(tag, r"(?U)^\s+|\s+$", ""))


def _normalised_tags(tags: DataFrame) -> DataFrame:
    return tags.select("userId", "movieId", normalise_tag("tag").alias("tag")).filter(
        F.col("tag").isNotNull() & (F.col("tag") != "")
    )


def tag_features(tags: DataFrame) -> DataFrame:
    """Per (movieId, normalised tag): uses and distinct users."""
    return _normalised_tags(tags).groupBy("movieId", "tag").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("userId").alias("users")
    )


def tag_features_approx(tags: DataFrame, precision: int = 12) -> DataFrame:
    """Tag features with approximate distinct-user counts, for tag logs too large for exact distincts.

    The sketch of a (movie, tag) pair with few users holds just these, and none
    grows beyond ``2^precision`` bytes (a standard error of 1.6% at 12).
    """
    return _normalised_tags(tags).groupBy("movieId", "tag").agg(
        F.count(F.lit(1)).alias("uses"),
        F.greatest(F.lit(1), F.hll_sketch_estimate(F.hll_sketch_agg("userId", precision))).cast("bigint").alias("users"),
    )


def movie_top_tags(tags: DataFrame, k: int = 3) -> DataFrame:
    """Per movie, its k most used normalised tags (ties: more users, then tag text)."""
    ranked = top_k_per_group(
        tag_features(tags), ["movieId"], [F.col("uses").desc(), F.col("users").desc(), F.col("tag").asc()], k
    )
    return ranked.select("movieId", F.col("rank").cast("int").alias("rank"), "tag", "uses")


def combined_tag_features(tags: DataFrame, tag_events: DataFrame) -> DataFrame:
    """Tag features over batch tag rows plus tag events (one row per event), users counted across both."""
    rows = tags.select("userId", "movieId", "tag").unionByName(tag_events.select("userId", "movieId", "tag"))
    return tag_features(rows)


# --- Loading the CSV files into tables --------------------------------------------------------------


def load_rating_tables(spark: SparkSession, csv_paths: dict, location: str, namespace: str | None = None) -> DataFrame:
    """Read the four CSV files under their schemas and write four typed tables, replacing an earlier load.

    Tables go to ``<location>/<kind>`` (and into ``namespace`` of the catalog
    when given). Returns (table, n_rows) counted from the written tables.
    """
    counts = []
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    for kind in ("ratings", "tags", "movies", "links"):
        df = read_rating_csv(spark, csv_paths[kind], kind)
        if namespace:
            df.write.mode("overwrite").format("parquet").saveAsTable(f"`{namespace}`.`{kind}`")
            stored = spark.table(f"`{namespace}`.`{kind}`")
        else:
            df.write.mode("overwrite").parquet(f"{location}/{kind}")
            stored = spark.read.parquet(f"{location}/{kind}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(kind).alias("table"), "n_rows"))
    return stack(counts)


# --- Entry points over a folder of tables ----------------------------------------------------------


def movie_attributes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release year and genre list of every stored movie."""
    return movie_attributes(read_rating_table(spark, source_dir, "movies"))


def movie_link_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """External addresses of every stored link row."""
    return movie_link_urls(read_rating_table(spark, source_dir, "links"))


def ratings_enrich_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored ratings with movie, link and tag data."""
    r = lambda k: read_rating_table(spark, source_dir, k)
    return ratings_enrich(r("ratings"), r("movies"), r("links"), r("tags"))


def rating_tables_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule breaches of the stored rating tables."""
    r = lambda k: read_rating_table(spark, source_dir, k)
    return rating_tables_audit(r("ratings"), r("tags"), r("movies"), r("links"))


def user_rating_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user statistics of the stored ratings."""
    return user_rating_stats(read_rating_table(spark, source_dir, "ratings"))


def movie_rating_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-movie statistics of the stored catalog and ratings."""
    return movie_rating_stats(read_rating_table(spark, source_dir, "movies"), read_rating_table(spark, source_dir, "ratings"))


def genre_rating_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-genre statistics of the stored catalog and ratings."""
    return genre_rating_stats(read_rating_table(spark, source_dir, "movies"), read_rating_table(spark, source_dir, "ratings"))


def user_genre_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user genre profile over the stored movies and ratings."""
    return user_genre_profile(read_rating_table(spark, source_dir, "movies"), read_rating_table(spark, source_dir, "ratings"))


def rating_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating features of the stored ratings, written as a table in a fresh folder and read back."""
    from tidemill.session import scratch_path

    path = scratch_path(spark, "rating_features")
    rating_features(read_rating_table(spark, source_dir, "ratings")).write.parquet(path)
    return spark.read.parquet(path)


def tag_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag features of the stored tags, written as a table in a fresh folder and read back."""
    from tidemill.session import scratch_path

    path = scratch_path(spark, "tag_features")
    tag_features(read_rating_table(spark, source_dir, "tags")).write.parquet(path)
    return spark.read.parquet(path)


def tag_features_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate tag features of the stored tags."""
    return tag_features_approx(read_rating_table(spark, source_dir, "tags"))


def movie_top_tags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three tags per movie of the stored tags."""
    return movie_top_tags(read_rating_table(spark, source_dir, "tags"))


# --- Reference SQL (DuckDB dialect), used by the tests to check the jobs ----------------------------

MOVIE_ATTRIBUTES_SQL = r"""
SELECT movieId, title, genres,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(title, '\s+$', ''), '\(([0-9]{4})\)$', 1), '') AS INTEGER)
           AS release_year,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
            ELSE list_filter(string_split(genres, '|'), lambda g: g <> '') END AS genre_list
FROM movies
"""

MOVIE_LINK_URLS_SQL = r"""
SELECT movieId,
       'https://movielens.org/movies/' || CAST(movieId AS VARCHAR) AS catalog_url,
       'http://www.imdb.com/title/tt' || imdbId || '/' AS imdb_url,
       'https://www.themoviedb.org/movie/' || CAST(tmdbId AS VARCHAR) AS tmdb_url
FROM movie_links
"""

RATINGS_ENRICH_SQL = r"""
WITH ut AS (
    SELECT userId, movieId, list_sort(list(DISTINCT tag)) AS tags
    FROM movie_tags WHERE tag IS NOT NULL GROUP BY 1, 2
)
SELECT r.userId, r.movieId, r.rating, r."timestamp", to_timestamp(r."timestamp") AS rated_at,
       m.title, m.genres, l.imdbId, l.tmdbId, coalesce(ut.tags, []::VARCHAR[]) AS tags
FROM movie_ratings r
LEFT JOIN movies m ON m.movieId = r.movieId
LEFT JOIN movie_links l ON l.movieId = r.movieId
LEFT JOIN ut ON ut.userId = r.userId AND ut.movieId = r.movieId
"""

USER_RATING_STATS_SQL = r"""
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies, avg(rating) AS mean_rating,
       to_timestamp(min("timestamp")) AS first_rated, to_timestamp(max("timestamp")) AS last_rated
FROM movie_ratings GROUP BY 1
"""

MOVIE_RATING_STATS_SQL = r"""
SELECT m.movieId, m.title, count(r.movieId) AS n_ratings, count(DISTINCT r.userId) AS n_users,
       avg(r.rating) AS mean_rating, to_timestamp(max(r."timestamp")) AS last_rated
FROM movies m LEFT JOIN movie_ratings r ON r.movieId = m.movieId
GROUP BY 1, 2
"""

GENRE_RATING_STATS_SQL = r"""
WITH mg AS (
    SELECT DISTINCT movieId, unnest(CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
                                   ELSE list_filter(string_split(genres, '|'), lambda g: g <> '') END) AS genre
    FROM movies
)
SELECT mg.genre, count(DISTINCT mg.movieId) AS n_movies, count(r.movieId) AS n_ratings, avg(r.rating) AS mean_rating
FROM mg LEFT JOIN movie_ratings r ON r.movieId = mg.movieId
GROUP BY 1
"""

RATING_FEATURES_SQL = r"""
WITH latest AS (
    SELECT userId, movieId, arg_max(rating, ("timestamp", rating)) AS rating, max("timestamp") AS "timestamp"
    FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
)
SELECT userId, movieId, rating, "timestamp",
       count(*) OVER (PARTITION BY userId) AS user_n, avg(rating) OVER (PARTITION BY userId) AS user_mean,
       count(*) OVER (PARTITION BY movieId) AS movie_n, avg(rating) OVER (PARTITION BY movieId) AS movie_mean
FROM latest
"""

TAG_FEATURES_SQL = r"""
WITH t AS (
    SELECT userId, movieId, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag FROM movie_tags
)
SELECT movieId, tag, count(*) AS uses, count(DISTINCT userId) AS users
FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY 1, 2
"""

MOVIE_TOP_TAGS_SQL = f"""
WITH f AS ({TAG_FEATURES_SQL}),
r AS (
    SELECT movieId, CAST(row_number() OVER (PARTITION BY movieId ORDER BY uses DESC, users DESC, tag ASC) AS INTEGER)
               AS rank, tag, uses
    FROM f
)
SELECT * FROM r WHERE rank <= 3
"""

USER_GENRE_PROFILE_SQL = f"""
WITH latest AS (
    SELECT userId, movieId, arg_max(rating, ("timestamp", rating)) AS rating
    FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
),
mg AS (
    SELECT movieId, unnest(list_distinct(genre_list)) AS genre FROM ({MOVIE_ATTRIBUTES_SQL})
)
SELECT l.userId, mg.genre, count(*) AS n_ratings, avg(l.rating) AS mean_rating
FROM latest l JOIN mg ON mg.movieId = l.movieId
GROUP BY 1, 2
"""
