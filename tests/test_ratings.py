"""Rating tables: attributes, links, enrichment, audit, features, CSV round trips and SQL checks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, duck, plan_text
from tidemill.plans import ratings as R


def test_movie_attributes_edge_titles(spark):
    rows = [(1, "Toy Story (1995)", "Animation|Children's"), (2, "Heat (1995) ", "Action||Crime"),
            (3, "Show (1994-1997)", "(no genres listed)"), (4, "Twin (Part 2) (2001)", "IMAX|Sci-fi"),
            (5, "No Year", "Drama"), (6, "Café, Le \"Bon\" (1960)", "Comedy")]
    df = spark.createDataFrame(rows, R.MOVIES_SCHEMA)
    got = {r["movieId"]: (r["release_year"], r["genre_list"]) for r in R.movie_attributes(df).collect()}
    assert got == {1: (1995, ["Animation", "Children's"]), 2: (1995, ["Action", "Crime"]), 3: (None, []),
                   4: (2001, ["IMAX", "Sci-fi"]), 5: (None, ["Drama"]), 6: (1960, ["Comedy"])}


def test_link_urls_keep_stored_ids(spark):
    df = spark.createDataFrame([(1, "0114709", 862), (2, "12345678", None)], R.LINKS_SCHEMA)
    got = {r["movieId"]: tuple(r)[1:] for r in R.movie_link_urls(df).collect()}
    assert got[1] == ("https://movielens.org/movies/1", "http://www.imdb.com/title/tt0114709/",
                      "https://www.themoviedb.org/movie/862")
    assert got[2] == ("https://movielens.org/movies/2", "http://www.imdb.com/title/tt12345678/", None)


def small_tables(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (1, 10, 3.5, 200), (1, 11, 5.5, 50), (2, 99, None, 10),
         (2, 10, 3.3, 20), (2, 10, 0.5, 20)], R.RATINGS_SCHEMA)
    tags = spark.createDataFrame(
        [(1, 10, "Funny", 1), (1, 10, " funny ", 2), (1, 10, "Funny", 3), (2, 10, "FUNNY", 4), (2, 12, None, 5),
         (2, 11, "  ", 6), (3, 77, "x", 7)], R.TAGS_SCHEMA)
    movies = spark.createDataFrame(
        [(10, "A (2000)", "Drama"), (11, "B", "Noir"), (12, "C (1999)", "(no genres listed)"), (13, "D (1990)", "Drama")],
        R.MOVIES_SCHEMA)
    links = spark.createDataFrame([(10, "0000010", 5), (11, "0000011", None)], R.LINKS_SCHEMA)
    return ratings, tags, movies, links


def test_enrich_keeps_one_row_per_rating(spark):
    ratings, tags, movies, links = small_tables(spark)
    out = R.ratings_enrich(ratings, movies, links, tags)
    assert out.count() == ratings.count()
    row = out.filter((F.col("userId") == 1) & (F.col("movieId") == 10)).first()
    assert row["tags"] == [" funny ", "Funny"] and row["title"] == "A (2000)" and row["tmdbId"] == 5
    assert out.filter(F.col("movieId") == 99).first()["tags"] == []


def test_audit_counts_each_rule(spark):
    ratings, tags, movies, links = small_tables(spark)
    got = {r["rule"]: r["violations"] for r in R.rating_tables_audit(ratings, tags, movies, links).collect()}
    assert got == {"rating_off_scale": 3, "rating_unknown_movie": 1, "tag_unknown_movie": 1, "duplicate_rating": 3,
                   "user_under_20": 2, "movie_unused": 1, "movie_without_link": 2, "title_without_year": 1,
                   "genre_unknown": 1}


def test_features_take_latest_rating_and_count_pairs_once(spark):
    ratings, *_ = small_tables(spark)
    got = {(r["userId"], r["movieId"]): tuple(r)[2:] for r in R.rating_features(ratings).collect()}
    assert got[(1, 10)] == (3.5, 200, 2, 4.5, 2, (3.5 + 3.3) / 2)
    assert got[(2, 10)] == (3.3, 20, 1, 3.3, 2, (3.5 + 3.3) / 2)
    assert (2, 99) not in got


def test_user_genre_profile_counts_latest_rating_once_per_genre(spark):
    ratings, _, movies, _ = small_tables(spark)
    movies = movies.unionByName(spark.createDataFrame([(14, "E (2010)", "Drama|Drama|Noir")], R.MOVIES_SCHEMA))
    ratings = ratings.unionByName(spark.createDataFrame([(1, 14, 2.0, 300), (1, 12, 4.0, 1)], R.RATINGS_SCHEMA))
    got = {(r["userId"], r["genre"]): (r["n_ratings"], r["mean_rating"]) for r in R.user_genre_profile(movies, ratings).collect()}
    # Movie 12 has no genres and movie 99 is not in the catalog, so neither shows up.
    assert got == {(1, "Drama"): (2, (3.5 + 2.0) / 2), (1, "Noir"): (2, (5.5 + 2.0) / 2), (2, "Drama"): (1, 3.3)}


def test_tag_features_normalise_and_count(spark):
    _, tags, *_ = small_tables(spark)
    got = {(r["movieId"], r["tag"]): (r["uses"], r["users"]) for r in R.tag_features(tags).collect()}
    assert got == {(10, "funny"): (4, 2), (77, "x"): (1, 1)}
    approx = {(r["movieId"], r["tag"]): (r["uses"], r["users"]) for r in R.tag_features_approx(tags).collect()}
    assert approx == got


def test_tag_features_approx_within_bounds(spark, sf001):
    tags = R.read_rating_table(spark, sf001, "tags")
    exact = R.tag_features(tags).withColumnRenamed("users", "u")
    joined = exact.join(R.tag_features_approx(tags), ["movieId", "tag", "uses"], "full")
    rows = joined.collect()
    assert all(r["u"] is not None and r["users"] is not None and r["users"] >= 1 for r in rows)
    within = sum(abs(r["users"] - r["u"]) <= 0.1 * r["u"] for r in rows)
    assert within >= 0.95 * len(rows) and all(abs(r["users"] - r["u"]) <= 0.3 * r["u"] for r in rows)


def test_csv_read_fails_on_a_field_of_the_wrong_type(spark, tmp_out):
    with open(f"{tmp_out}/bad.csv", "w", encoding="utf-8") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,2,4.5,100\nx,2,4.5,100\n")
    with pytest.raises(Exception):
        R.read_rating_csv(spark, f"{tmp_out}/bad.csv", "ratings").collect()


def test_genre_stats_count_each_movie_genre_once(spark):
    movies = spark.createDataFrame([(1, "A", "Drama|Drama|War"), (2, "B", "Drama"), (3, "C", "(no genres listed)")],
                                   R.MOVIES_SCHEMA)
    ratings = spark.createDataFrame([(1, 1, 4.0, 1), (2, 1, None, 2), (1, 2, 2.0, 3), (1, 9, 5.0, 4)], R.RATINGS_SCHEMA)
    got = {r["genre"]: tuple(r)[1:] for r in R.genre_rating_stats(movies, ratings).collect()}
    assert got == {"Drama": (2, 3, 3.0), "War": (1, 2, 4.0)}


@pytest.mark.parametrize("name", [
    "MOVIE_ATTRIBUTES", "MOVIE_LINK_URLS", "RATINGS_ENRICH", "USER_RATING_STATS", "MOVIE_RATING_STATS",
    "GENRE_RATING_STATS", "RATING_FEATURES", "TAG_FEATURES", "MOVIE_TOP_TAGS", "USER_GENRE_PROFILE",
])
def test_jobs_match_reference_sql(spark, sf001, name):
    job = getattr(R, name.lower() + "_job")
    assert bag(job(spark, sf001).collect()) == bag(duck(sf001).execute(getattr(R, name + "_SQL")).fetchall())


def test_audit_pair_rules_match_sql_on_stored_tables(spark, sf001):
    tables = [R.read_rating_table(spark, sf001, k) for k in ("ratings", "tags", "movies", "links")]
    got = {r["rule"]: r["violations"] for r in R.rating_tables_audit(*tables).collect()}
    con = duck(sf001)
    thin = con.execute(
        "SELECT count(*) FROM (SELECT userId FROM movie_ratings GROUP BY userId HAVING count(DISTINCT movieId) < 20)"
    ).fetchone()[0]
    repeats = con.execute(
        "SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM movie_ratings GROUP BY userId, movieId)"
    ).fetchone()[0]
    assert (got["user_under_20"], got["duplicate_rating"]) == (thin, repeats)


def test_a_hot_movie_is_dealt_over_several_tasks(spark):
    ratings = spark.range(3000).select(
        F.col("id").alias("userId"), F.when(F.col("id") % 3 > 0, F.lit(1)).otherwise(F.col("id")).cast("bigint").alias("movieId"),
        F.lit(4.0).alias("rating"), F.lit(1).cast("bigint").alias("timestamp"))
    movies = spark.createDataFrame([(1, "Hot (2000)", "Drama")], "movieId bigint, title string, genres string")
    links = spark.createDataFrame([(1, "0000001", 1), (3, "0000003", 3)], "movieId bigint, imdbId string, tmdbId bigint")
    tags = spark.createDataFrame([], "userId bigint, movieId bigint, tag string, timestamp bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features, enriched = R.rating_features(ratings), R.ratings_enrich(ratings, movies, links, tags)
        for result in (features, enriched):
            assert re.search(r"SortMergeJoin \[movieId#\d+L, __salt#\d+L\]", plan_text(result))
        assert {tuple(r) for r in features.where("movieId = 1").select("movie_n", "movie_mean").distinct().collect()} == {(2000, 4.0)}
        found = enriched.groupBy("title", "imdbId").count().collect()
        assert {tuple(r) for r in found} == {("Hot (2000)", "0000001", 2000), (None, "0000003", 1), (None, None, 999)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
