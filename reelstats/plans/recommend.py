"""Recommendations from learned factors, and a check of them against what users rated later.

Every user and every movie gets a vector of factors, fitted by alternating least squares to who rated
what. A user's best unseen movies are found from these vectors in blocks of movies of a fixed size, so
a task needs memory for one block and some users, whatever the number of either.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.aggregates import counted
from reelstats.operators.dimensions import latest_by_key
from reelstats.operators.ordering import global_rank, top_k_per_group
from reelstats.session import checkpoint_dir, materialize

# Functions of this module run on executors; ship them by value so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Factors of each user and movie.
RANK = 8
#: Movies that are scored at once; their factors go to every task.
MOVIE_BLOCK = 1 << 16
#: Cells of a score matrix (users x movies) that a task holds at once.
CELLS = 1 << 23
#: Neighbouring movies of which first only the highest score is compared.
STRIP = 64


def fit_factors(pairs: DataFrame, rank: int = RANK, steps: int = 8, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(user_id, factors) and (movie_id, factors), such that products are high for pairs in `pairs`.

    `pairs` has one row per user_id and movie_id. Ids are numbered first, as the fit takes 32-bit ids.
    """
    checkpoint_dir(pairs.sparkSession)  # the fit cuts its lineage there
    users, movies = (
        global_rank(pairs.select(c).distinct(), [F.asc(c)], f"{c}_no") for c in ("user_id", "movie_id")
    )
    rows = pairs.join(users, "user_id").join(movies, "movie_id").select(
        F.col("user_id_no").cast("int"), F.col("movie_id_no").cast("int"), F.lit(1.0).alias("seen")
    )
    blocks = max(8, rows.count() // 4_000_000)
    als = ALS(
        rank=rank, maxIter=steps, regParam=0.1, alpha=5.0, implicitPrefs=True, seed=seed, numUserBlocks=blocks,
        numItemBlocks=blocks, userCol="user_id_no", itemCol="movie_id_no", ratingCol="seen", checkpointInterval=2,
    )
    model = als.fit(rows)
    named = lambda factors, ids, c: factors.join(ids, F.col("id") == F.col(f"{c}_no")).select(
        c, F.col("features").cast("array<double>").alias("factors")
    )
    return named(model.userFactors, users, "user_id"), named(model.itemFactors, movies, "movie_id")


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores, the first ones of equal scores; rows are whole strips long.

    They lie in the k strips whose own highest scores are highest, so only these are sorted.
    """
    strips = np.argsort(-scores.reshape(len(scores), -1, STRIP).max(axis=2), axis=1, kind="stable")[:, :k]
    columns = (np.sort(strips, axis=1)[:, :, None] * STRIP + np.arange(STRIP)).reshape(len(scores), -1)
    order = np.argsort(-np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable")[:, :k]
    return np.take_along_axis(columns, order, axis=1)


def _best_of_block(ids: np.ndarray, factors: np.ndarray, k: int):
    """Each user's k best movies of a block, given by ascending id, without those seen."""
    factors = np.concatenate([factors, np.zeros((-len(ids) % STRIP, factors.shape[1]))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // len(factors))
        for batch in (b.slice(n, step) for b in batches for n in range(0, b.num_rows, step)):
            own = np.array(batch.column("factors").to_pylist(), float).reshape(batch.num_rows, -1)
            scores = own @ factors.T
            scores[:, len(ids):] = -np.inf
            for row, seen in zip(scores, batch.column("seen"), strict=True):
                if seen.is_valid:
                    seen = seen.values.to_numpy(zero_copy_only=False)
                    at = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
                    row[at[ids[at] == seen]] = -np.inf
            best = _highest(scores, k)
            user = np.repeat(np.arange(batch.num_rows), best.shape[1])
            score = scores[user, best.ravel()]
            left = np.isfinite(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_id").take(pa.array(user[left])), pa.array(ids[best.ravel()[left]]), pa.array(score[left])],
                ["user_id", "movie_id", "score"],
            )

    return run


def best_unseen(users: DataFrame, movies: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, movie_id, score): each user's k movies of highest score that they haven't seen.

    `users` (user_id, factors) and `movies` (movie_id, factors) are scored by the product of their
    factors; `seen` has distinct (user_id, movie_id). Equal scores go by movie_id.
    """
    lists = seen.groupBy("user_id").agg(F.collect_list("movie_id").alias("seen"))  # at most the catalogue
    rows = materialize(users.join(lists, "user_id", "left"), "users-to-score")
    placed = materialize(
        global_rank(movies, [F.asc("movie_id")], "place").withColumn("block", F.expr(f"(place - 1) div {MOVIE_BLOCK}")),
        "movie-blocks",
    )
    found = []
    for block in range((placed.agg(F.max("block")).first()[0] or 0) + 1):
        part = placed.where(F.col("block") == block).orderBy("movie_id").select("movie_id", "factors").toPandas()
        if len(part):
            score = _best_of_block(part["movie_id"].to_numpy(np.int64), np.array(part["factors"].tolist()), k)
            found.append(rows.mapInArrow(score, "user_id long, movie_id long, score double"))
    if not found:
        return rows.selectExpr("user_id", "0 rank", "0L movie_id", "0D score").limit(0)
    best = reduce(DataFrame.unionByName, found)
    return top_k_per_group(best, ["user_id"], [F.desc("score"), F.asc("movie_id")], k).select(
        "user_id", "rank", "movie_id", "score"
    )


def first_unseen(users: DataFrame, movies: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, movie_id): the first k movies in the order of their `place` that each user hasn't seen.

    Places count from 1. Who has seen n movies finds k others among the first n + k, so no user meets
    the whole catalogue.
    """
    placed = seen.join(movies, "movie_id").groupBy("user_id").agg(F.collect_list("place").alias("seen"))
    own = F.coalesce("seen", F.array().cast("array<long>"))
    left = F.array_except(F.sequence(F.lit(1).cast("long"), F.size(own).cast("long") + k), own)
    lists = users.join(placed, "user_id", "left").select("user_id", F.posexplode(F.slice(left, 1, k)).alias("rank", "place"))
    return lists.join(movies, "place").select("user_id", (F.col("rank") + 1).alias("rank"), "movie_id")


def user_top_n_recommendations(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """For each rater, the n catalogued movies they have not rated that their factors score highest.

    A movie that nobody has rated scores 0.
    """
    pairs = materialize(counted(ratings).select("user_id", "movie_id").distinct(), "rated-pairs")
    titles = latest_by_key(movies, "movie_id", columns=["title"])
    user_factors, movie_factors = fit_factors(pairs)
    none = F.array_repeat(F.lit(0.0), RANK)
    catalogue = titles.join(movie_factors, "movie_id", "left").select("movie_id", F.coalesce("factors", none).alias("factors"))
    best = best_unseen(user_factors, catalogue, pairs, n)
    return best.join(titles, "movie_id").select("user_id", "rank", "movie_id", "title", "score")


def recommendation_backtest(ratings: DataFrame, movies: DataFrame, cutoff_ts: int = 1704067200, k: int = 10) -> DataFrame:
    """(method, user_id, rank, movie_id, hit): k movies per user from ratings before a time, and which came true.

    Users with ratings on both sides of `cutoff_ts` get two lists of catalogued movies that they hadn't
    rated before it: 'most_rated' by the number of earlier raters, 'learned' by factors fitted to the
    earlier ratings. A hit is a movie that the user rated at or after that time.
    """
    rows = counted(ratings).where("ts is not null")
    pairs = lambda part: part.select("user_id", "movie_id").distinct()
    past = materialize(pairs(rows.where(F.col("ts") < cutoff_ts)), "past-pairs")
    future = materialize(pairs(rows.where(F.col("ts") >= cutoff_ts)), "future-pairs")
    users = past.select("user_id").distinct().join(future, "user_id", "left_semi")
    raters = past.join(movies, "movie_id", "left_semi").groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    popular = global_rank(raters, [F.desc("raters"), F.asc("movie_id")], "place")
    user_factors, movie_factors = fit_factors(past)
    lists = {
        "most_rated": first_unseen(users, popular.select("movie_id", F.col("place").cast("long")), past, k),
        "learned": best_unseen(
            user_factors.join(users, "user_id", "left_semi"), movie_factors.join(raters, "movie_id", "left_semi"), past, k
        ).drop("score"),
    }
    both = reduce(DataFrame.unionByName, [rows.withColumn("method", F.lit(name)) for name, rows in lists.items()])
    return both.join(future.withColumn("hit", F.lit(True)), ["user_id", "movie_id"], "left").select(
        "method", "user_id", "rank", "movie_id", F.coalesce("hit", F.lit(False)).alias("hit")
    )


#: The 'most_rated' lists of `recommendation_backtest`, for k = 10 and 2024.
MOST_RATED_BACKTEST_SQL = """
WITH c AS (SELECT user_id, movie_id, ts >= 1704067200 AS late FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
past AS (SELECT DISTINCT user_id, movie_id FROM c WHERE NOT late),
future AS (SELECT DISTINCT user_id, movie_id FROM c WHERE late),
popular AS (SELECT movie_id, count(*) AS n FROM past WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY 1),
u AS (SELECT user_id FROM past INTERSECT SELECT user_id FROM future),
r AS (SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS rank
      FROM u CROSS JOIN popular ANTI JOIN past USING (user_id, movie_id))
SELECT 'most_rated' AS method, user_id, CAST(rank AS INTEGER) AS rank, movie_id,
       (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM future) AS hit
FROM r WHERE rank <= 10
"""
