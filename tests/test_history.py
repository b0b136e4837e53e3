"""Training history and charts: a brute-force version, the law of never looking ahead, and SQL. The small tables are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tests.helpers import bag, duck
from tidemill.plans import charts
from tidemill.plans.ratings import MOVIES_SCHEMA, RATINGS_SCHEMA, TAGS_SCHEMA


@pytest.fixture(scope="module")
def rows():
    """Repeats, re-ratings, ratings of one second, times before 1970 and a user with most of the rows."""
    draw = random.Random(5)
    time = lambda: draw.choice([-90_000, -1, 0, 5, 86_399, 86_400, 200_000, 200_001])
    ratings = [(draw.choice([1, 1, 1, 2, 3]), draw.randrange(4), draw.choice([0.5, 3.0, 5.0, 7.5]), time()) for _ in range(150)]
    tags = [(draw.randrange(3), draw.randrange(5), draw.choice(["a", "b", "", None]), time()) for _ in range(60)]
    return ratings + [(1, 1, None, 5), (9, 77, 4.0, 3)], tags


def expected(ratings, tags):
    rated = {r for r in ratings if r[2] is not None}
    mean = lambda rs: sum(r[2] for r in rs) / len(rs) if rs else None
    for user, movie, rating, time in rated:
        mine = [r for r in rated if r[0] == user and r[3] < time]
        others = [r for r in rated if r[1] == movie and r[3] < time]
        last = max(((r[3], r[2]) for r in mine if r[1] == movie), default=(None, None))[1]
        said = {t for t in tags if t[1] == movie and t[2] is not None and t[3] < time}
        yield user, movie, rating, time, len(mine), mean(mine), len(others), mean(others), last, len(said)


def test_charts_weigh_few_ratings_less(spark):
    ratings = [(u, 1, 4.0, 1) for u in range(100)] + [(1, 2, 5.0, 1), (1, 3, 1.0, 1), (1, 3, 5.0, 2), (1, 99, 0.5, 1)]
    movies = [(1, "Liked", "Drama|Drama"), (2, "One fan", "Drama|War"), (3, "Same", "(no genres listed)"), (4, "Unrated", "War")]
    found = charts.movie_charts(spark.createDataFrame(ratings, RATINGS_SCHEMA), spark.createDataFrame(movies, MOVIES_SCHEMA), k=2)
    mean = 410 / 102
    single = round((5 + 25 * mean) / 26, 6)
    many = round((400 + 25 * mean) / 125, 6)
    assert bag(found.collect()) == bag([("(all)", 1, 2, "One fan", 1, single), ("(all)", 2, 3, "Same", 1, single), ("Drama", 1, 2, "One fan", 1, single),
                                        ("Drama", 2, 1, "Liked", 100, many), ("War", 1, 2, "One fan", 1, single)])
    assert charts.movie_charts(spark.createDataFrame([], RATINGS_SCHEMA), spark.createDataFrame(movies, MOVIES_SCHEMA)).count() == 0


@pytest.mark.parametrize("job, sql", [(charts.movie_charts_job, charts.MOVIE_CHARTS_SQL)])
def test_stored_tables_match_sql(spark, sf001, job, sql):
    assert bag(job(spark, sf001).collect()) == bag(duck(sf001).execute(sql).fetchall())
