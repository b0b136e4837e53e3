"""Recommendations of movies that nobody has rated yet, against a brute-force version. The ratings and messages are made up for the tests."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from tests.helpers import bag
from tests.test_streaming import at
from tidemill.plans import new_movies
from tidemill.plans.ratings import MOVIES_SCHEMA, RATINGS_SCHEMA, TAGS_SCHEMA
from tidemill.streaming.messages import MESSAGE_SCHEMA, MessageSource

GENRES = ["Drama", "War", "Comedy", "space", "Noir"]


def expected(ratings, movies, tags, n):
    traits = {m: {("g", g) for g in genres.split("|") if g and genres != "(no genres listed)"} | {("t", t) for film, t in tags if film == m} for m, _, genres in movies}
    titles, new = {m: t for m, t, _ in movies}, sorted(traits.keys() - {m for _, m, _ in ratings}, reverse=True)
    per_user = defaultdict(list)
    for user, movie, rating in ratings:
        per_user[user].append((movie, rating))
    for user, rated in per_user.items():
        mean, offs = sum(r for _, r in rated) / len(rated), defaultdict(list)
        for movie, rating in rated:
            for t in traits.get(movie, ()):
                offs[t].append(rating - mean)
        taste = lambda t: sum(offs[t]) / (len(offs[t]) + 5)
        scores = [(round(mean + (sum(map(taste, sorted(traits[m]))) / len(traits[m]) if traits[m] else 0), 6), m) for m in new]
        for rank, (score, movie) in enumerate(sorted(scores, reverse=True)[:n], 1):
            yield user, rank, movie, titles[movie], score


@pytest.mark.parametrize("sizes", [{}, {"block_movies": 7, "task_tastes": 40}])
def test_scores_equal_brute_force(spark, sizes):
    """User 1 rated most; movie 99 is not in the catalog; a tag is spelt like a genre; some new movies have equal traits or none."""
    draw = random.Random(8)
    movies = [(m, f"M{m}", "|".join(draw.choices(GENRES, k=draw.randrange(1, 4))) if m % 6 else "(no genres listed)") for m in range(60)]
    pairs = {(draw.choice([1, 1, 1, 2, 3, 4, 5]), draw.randrange(30)) for _ in range(90)} | {(6, 99)}
    ratings = [(u, m, draw.choice([0.5, 2.0, 3.5, 5.0])) for u, m in sorted(pairs)]
    tags = sorted({(draw.randrange(70), draw.choice(["space", "slow", "Été", ""])) for _ in range(60)})
    found = new_movies.new_movie_recommendations(
        spark.createDataFrame(ratings, "userId long, movieId long, rating double"), spark.createDataFrame(movies, MOVIES_SCHEMA),
        spark.createDataFrame(tags, "movieId long, tag string"), n=4, **sizes)
    assert bag(found.collect()) == bag(expected(ratings, movies, tags, 4))


def test_of_equal_movies_only_those_that_win_ties_are_scored(spark):
    films = [(m, t) for m in range(1, 40) for t in (["genre War", "tag slow"] if m % 2 else ["genre War"])] + [(m, None) for m in range(40, 50)]
    kept = new_movies.without_outdone(spark.createDataFrame(films, "movieId long, trait string"), 2)
    assert bag(kept.collect()) == bag([r for r in films if r[0] in (36, 37, 38, 39, 48, 49)])


def test_without_new_movies_or_ratings(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    tags = table([], "movieId long, tag string")
    one = table([(1, 1, 3.0)], "userId long, movieId long, rating double")
    assert new_movies.new_movie_recommendations(one, table([(1, "Seen", "Drama")], MOVIES_SCHEMA), tags).count() == 0
    assert new_movies.new_movie_recommendations(one.limit(0), table([(1, "New", "Drama")], MOVIES_SCHEMA), tags).count() == 0


def test_streamed_movies_are_recommended_until_they_are_rated(spark, tmp_out):
    event = lambda k, kind, **body: (k, at(k), at(k), kind, json.dumps(body))
    events = [event(1, "movies", movieId=7, title="Streamed", genres="War"), event(2, "movies", movieId=8, title="Rated at once", genres="War"),
              event(3, "ratings", userId=2, movieId=8, rating=5.0, timestamp=9), event(4, "tags", userId=2, movieId=7, tag=" Slow ", timestamp=9)]
    spark.createDataFrame(events, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_out}/in")
    found = new_movies.recommend_streamed_movies(
        spark, spark.createDataFrame([(1, 1, 5.0, 1), (1, 2, 1.0, 1)], RATINGS_SCHEMA), spark.createDataFrame([(1, "A", "War"), (2, "B", "Drama")], MOVIES_SCHEMA),
        spark.createDataFrame([(1, 2, "slow", 1)], TAGS_SCHEMA), MessageSource(f"{tmp_out}/in"), f"{tmp_out}/out")
    assert bag(found.collect()) == bag([(1, 1, 7, "Streamed", 3.0), (2, 1, 7, "Streamed", 5.0)])
