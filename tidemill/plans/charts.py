"""Charts of the best-rated movies, for users whom the recommender does not know yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.relational import top_k_per_group
from tidemill.plans.ratings import MOVIE_ATTRIBUTES_SQL, latest_ratings, movie_attributes, read_rating_table

#: The chart of all rated movies.
OVERALL = "(all)"


def movie_charts(ratings: DataFrame, movies: DataFrame, k: int = 10, weight: float = 25) -> DataFrame:
    """The ``k`` best catalog movies of every genre and overall, by latest ratings.

    A movie's score is the mean of its ratings and of ``weight`` more that equal the
    mean of all, so that a few high ratings do not lead a chart. Ratings are summed per movie
    before anything is joined. Movies without ratings are in no chart.
    """
    rated = latest_ratings(ratings).groupBy("movieId").agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    catalog = movie_attributes(movies).join(rated, "movieId")
    mean = movies.select("movieId").join(rated, "movieId").agg(F.sum("total") / F.sum("n_ratings")).scalar()
    scored = catalog.withColumn("score", F.round((F.col("total") + weight * mean) / (F.col("n_ratings") + weight), 6))
    genres = F.coalesce("genre_list", F.array().cast("array<string>"))
    listed = scored.withColumn("chart", F.explode(F.array_distinct(F.concat(F.array(F.lit(OVERALL)), genres))))
    best = top_k_per_group(listed, ["chart"], [F.desc("score"), F.desc("n_ratings"), F.asc("movieId")], k)
    return best.select("chart", "rank", "movieId", "title", "n_ratings", "score")


def movie_charts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charts of the stored ratings and movies."""
    return movie_charts(*(read_rating_table(spark, source_dir, kind) for kind in ("ratings", "movies")))


MOVIE_CHARTS_SQL = f"""
WITH latest AS (
  SELECT movieId, arg_max(rating, (timestamp, rating)) AS rating FROM movie_ratings
  WHERE rating IS NOT NULL AND movieId IN (SELECT movieId FROM movies) GROUP BY userId, movieId
), scored AS (
  SELECT movieId, count(*) AS n_ratings, round((sum(rating) + 25 * (SELECT avg(rating) FROM latest)) / (count(*) + 25), 6) AS score
  FROM latest GROUP BY 1
), charts AS (
  SELECT movieId, title, '{OVERALL}' AS chart FROM movies
  UNION SELECT movieId, title, unnest(genre_list) FROM ({MOVIE_ATTRIBUTES_SQL})
)
SELECT chart, CAST(row_number() OVER (PARTITION BY chart ORDER BY score DESC, n_ratings DESC, movieId) AS INTEGER) AS rank,
       movieId, title, n_ratings, score
FROM charts JOIN scored USING (movieId) QUALIFY rank <= 10
"""
