"""Recommends catalog movies that nobody has rated yet, by what they have in common with movies that users have rated.

A model of ratings knows nothing about such movies. Their traits are all there is to go by: their genres and
tags. A user's taste for a trait is how far the user's ratings of movies with it lie from the user's mean.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.relational import join_uneven, top_k_per_group
from tidemill.plans.ratings import combined_tag_features, movie_attributes
from tidemill.session import checkpoint_root
from tidemill.streaming.jobs import merge_catalog, merge_ratings, stream_load_tables
from tidemill.streaming.messages import MessageSource

#: Ratings that count as neutral beside those of a trait, so that a single one shapes a taste only little.
NEUTRAL = 5
#: New movies of a block, and the tastes that one task takes (about 100 MB).
BLOCK_MOVIES, TASK_TASTES = 1024, 2_000_000
#: Cells that are scored at once.
STEP = 1 << 22


def movie_traits(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Each catalog movie's distinct genres and tags: ``movieId``, ``trait``. A genre and a tag spelt alike are two traits."""
    genres = movie_attributes(movies).select("movieId", F.explode(F.array_distinct("genre_list")).alias("trait"))
    said = tags.select("movieId", "tag").where("tag IS NOT NULL").distinct().join(movies.select("movieId"), "movieId", "left_semi")
    return genres.select("movieId", F.concat(F.lit("genre "), "trait").alias("trait")).unionByName(
        said.select("movieId", F.concat(F.lit("tag "), "tag").alias("trait")))


def user_tastes(ratings: DataFrame, traits: DataFrame, neutral: float = NEUTRAL) -> DataFrame:
    """Each user's ``taste`` for every trait among the rated movies, and one row without a trait that holds the user's mean rating."""
    means = ratings.groupBy("userId").agg(F.avg("rating").alias("mean"))
    off = ratings.join(means, "userId").select("userId", "movieId", (F.col("rating") - F.col("mean")).alias("off"))
    tastes = join_uneven(off, traits, "movieId", ["userId"]).groupBy("userId", "trait").agg((F.sum("off") / (F.count("*") + neutral)).alias("taste"))
    return tastes.unionByName(means.select("userId", F.lit(None).cast("string").alias("trait"), F.col("mean").alias("taste")))


def _best_of_block(n: int):
    """A function that scores a block of movies for some users and keeps each user's n best."""

    def solve(users: pa.Table, films: pa.Table) -> pa.Table:
        # The largest id comes first, so a stable sort by score leaves ties in order.
        movies, column = np.unique(films["movieId"].to_numpy(), return_inverse=True)
        movies, column = movies[::-1], len(movies) - 1 - column
        names = films["trait"].drop_null().unique()
        place = lambda side: pc.fill_null(pc.index_in(side["trait"], value_set=names), -1).to_numpy()
        trait = place(films)
        order = np.argsort(trait, kind="stable")[np.count_nonzero(trait < 0):]
        carriers, starts = column[order], np.searchsorted(trait[order], np.arange(len(names) + 1))
        n_traits = np.maximum(np.bincount(carriers, minlength=len(movies)), 1)

        # In order of traits, movies with equal traits add up equal numbers in equal order.
        users = users.sort_by([("userId", "ascending"), ("trait", "ascending")])
        user, taste, trait, is_mean = users["userId"].to_numpy(), users["taste"].to_numpy(), place(users), users["trait"].is_null().to_numpy()
        people, means = user[is_mean], taste[is_mean]
        user, taste, trait = (x[trait >= 0] for x in (user, taste, trait))
        found = []
        step = max(1, STEP // max(len(movies), len(carriers), 1)) if len(movies) else len(people) + 1
        for k in range(0, len(people) if len(movies) else 0, step):
            some = people[k : k + step]
            rows = slice(np.searchsorted(user, some[0]), np.searchsorted(user, some[-1], "right"))
            first, sizes = starts[trait[rows]], np.diff(starts)[trait[rows]]
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            cell = np.repeat(np.searchsorted(some, user[rows]), sizes) * len(movies) + carriers[np.repeat(first, sizes) + within]
            sums = np.bincount(cell, np.repeat(taste[rows], sizes), len(some) * len(movies)).reshape(len(some), -1)
            score = means[k : k + step, None] + sums / n_traits
            score = np.copysign(np.floor(np.abs(score) * 1e6 + 0.5) / 1e6, score)
            best = np.argsort(-score, axis=1, kind="stable")[:, :n]
            found.append((np.repeat(some, best.shape[1]), movies[best].ravel(), np.take_along_axis(score, best, 1).ravel()))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["userId", "movieId", "score"])

    return solve


def without_outdone(films: DataFrame, n: int) -> DataFrame:
    """The rows (``movieId``, ``trait``) of movies that can be among a user's ``n`` best.

    Movies with the same traits suit a user equally well, and ties go to the larger ``movieId``, so only the ``n`` largest of them can.
    """
    sets = films.groupBy("movieId").agg(F.sort_array(F.collect_set("trait")).alias("traits"))
    return top_k_per_group(sets, ["traits"], [F.desc("movieId")], n).select("movieId", F.explode_outer("traits").alias("trait"))


def new_movie_recommendations(ratings: DataFrame, movies: DataFrame, tags: DataFrame, n: int = 10, neutral: float = NEUTRAL,
                              block_movies: int = BLOCK_MOVIES, task_tastes: int = TASK_TASTES) -> DataFrame:
    """For every user with a rating, the ``n`` unrated catalog movies that suit the user's tastes best.

    ``ratings`` holds one row per user and movie. A movie's score is the user's mean rating plus the mean taste for its traits;
    ties go to the larger ``movieId``. Blocks of new movies meet parts of the users, and each such task returns the best
    of its block, so pairs of users and movies are never written out. Only traits that new movies carry are looked at, and
    of new movies with the same traits only the ``n`` that win ties.
    """
    checkpoint_root(ratings.sparkSession)
    ratings = ratings.where("userId IS NOT NULL AND rating IS NOT NULL").select("userId", "movieId", "rating")
    rated = ratings.select("movieId").distinct()
    traits = movie_traits(movies, tags).checkpoint()
    films = without_outdone(movies.join(rated, "movieId", "left_anti").select("movieId").join(traits, "movieId", "left"), n).checkpoint()
    wanted = join_uneven(traits, films.select("trait").distinct(), "trait", ["movieId"], "left_semi")
    tastes = user_tastes(ratings, wanted, neutral).checkpoint()

    blocks = max(1, math.ceil(films.agg(F.count_distinct("movieId")).first()[0] / block_movies))
    parts = max(8, math.ceil(tastes.count() / task_tastes))
    each = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    users = tastes.withColumns({"part": F.pmod(F.hash("userId"), F.lit(parts)), "block": each(blocks)})
    dealt = films.withColumns({"block": F.pmod(F.hash("movieId"), F.lit(blocks)), "part": each(parts)})
    scored = users.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInArrow(_best_of_block(n), "userId long, movieId long, score double")
    best = top_k_per_group(scored, ["userId"], [F.desc("score"), F.desc("movieId")], n)
    return join_uneven(best, movies.select("movieId", "title"), "movieId", ["userId"]).select("userId", "rank", "movieId", "title", "score")


def recommend_streamed_movies(spark: SparkSession, ratings: DataFrame, movies: DataFrame, tags: DataFrame, source: MessageSource, out_dir: str,
                              **params) -> DataFrame:
    """Merge streamed ratings, tags and catalog records into the batch tables, then recommend what nobody has rated yet.

    The stream's tables and its checkpoint stay under ``out_dir``; a later run goes on from there.
    """
    checkpoint_root(spark)
    streamed = stream_load_tables(spark, source, f"{out_dir}/stream_tables", f"{out_dir}/_checkpoint")
    merged = merge_ratings(ratings, streamed["ratings"]).checkpoint()
    catalog = merge_catalog(movies, streamed["movies"], ["title", "genres"]).checkpoint()
    return new_movie_recommendations(merged, catalog, combined_tag_features(tags, streamed["tags"]), **params)
