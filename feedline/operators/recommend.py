"""Collaborative-filtering recommendations with Spark ML's alternating least squares.

Ids are meaningful only within one archive, so each archive gets its own model;
the archives are a handful of file paths, the only thing listed on the driver.
Users and movies are scored in blocks, and each block leaves out what its users
have rated before it keeps their best movies. So a user has ``k`` candidates per
block of movies, however many movies they rated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import shared_dir, ship_package

BLOCK_USERS = 1000
BLOCK_MOVIES = 4000


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 42):
    """An explicit-feedback ALS model on (user_id, movie_id, rating)."""
    shared_dir(ratings.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", seed=seed, checkpointInterval=5)
    data = ratings.select(F.col("user_id").cast("int").alias("user"), F.col("movie_id").cast("int").alias("item"),
                          F.col("rating").cast("float").alias("rating"))
    return als.fit(data)


def _best_in_block(k: int):
    """For every user of a block the ``k`` best-scored movies of a block that they have not rated."""

    def score(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if users.empty or movies.empty:
            return pd.DataFrame({"user_id": [], "movie_id": [], "score": []})
        movies = movies.sort_values("id")  # equal scores stay in this order
        ids = movies["id"].to_numpy()
        worst_first = -(np.stack(users["features"].to_numpy()) @ np.stack(movies["features"].to_numpy()).T)
        for row, rated in enumerate(users["rated"]):
            if rated is not None:
                worst_first[row, np.searchsorted(ids, rated)] = np.inf
        best = np.argsort(worst_first, axis=1, kind="stable")[:, :k]
        scores = -np.take_along_axis(worst_first, best, axis=1)
        row, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"user_id": users["id"].to_numpy()[row], "movie_id": ids[best[row, place]], "score": scores[row, place]})

    return score


def _top_unrated(model, rated: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-scored movies that each user of the model has not rated."""
    ship_package(rated.sparkSession)
    users, movies = model.userFactors, model.itemFactors
    user_blocks, movie_blocks = -(-users.count() // BLOCK_USERS), -(-movies.count() // BLOCK_MOVIES)
    block = lambda column, blocks: F.pmod(F.xxhash64(F.col(column).cast("int")), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    known = (rated.groupBy(F.col("user_id").cast("int").alias("id"), block("movie_id", movie_blocks).alias("movie_block"))
             .agg(F.collect_list(F.col("movie_id").cast("int")).alias("rated")))
    asking = (users.select("id", "features", block("id", user_blocks).alias("user_block"), every(movie_blocks).alias("movie_block"))
              .join(known, ["id", "movie_block"], "left"))
    offered = movies.select("id", "features", block("id", movie_blocks).alias("movie_block"), every(user_blocks).alias("user_block"))
    keys = ["user_block", "movie_block"]
    scored = asking.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(
        _best_in_block(k), "user_id long, movie_id long, score double")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id"))
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def recommend_unrated(ratings: DataFrame, k: int = 10, rank: int = 10, max_iter: int = 10,
                      reg: float = 0.1) -> DataFrame:
    """Per archive and user, the ``k`` best-scored movies the user has not rated.

    Returns archive, user_id, movie_id, score, rank (1 = best).
    """
    archives = [r["archive"] for r in ratings.select("archive").distinct().orderBy("archive").collect()]
    results = []
    for archive in archives:
        part = ratings.filter(F.col("archive") == archive)
        rated = part.select("user_id", "movie_id").distinct()
        model = fit_als(part, rank=rank, max_iter=max_iter, reg=reg)
        results.append(_top_unrated(model, rated, k).select(F.lit(archive).alias("archive"), "user_id", "movie_id", "score", "rank"))
    if not results:
        schema = "archive STRING, user_id BIGINT, movie_id BIGINT, score DOUBLE, rank INT"
        return ratings.sparkSession.createDataFrame([], schema)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
