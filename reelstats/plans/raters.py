"""What raters did in each year, and movie means in which every group of raters has its fair weight."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN, utc_year
from reelstats.operators.aggregates import counted, spread
from reelstats.operators.dimensions import movie_genres
from reelstats.plans.common_sql import LATEST_MOVIES_CTE, MOVIE_GENRES_CTE, UTC_YEAR_SQL, with_ctes
from reelstats.plans.dimensions import user_segments
from reelstats.session import materialize

GROUPS = ["gender_segment", "age_group", "occupation"]


def yearly_recap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rater and UTC year: rating_count, busier_than, main_genre and longest_streak of days.

    busier_than is the share of the year's raters with fewer ratings. It is read off a histogram of
    rating counts, so raters are never sorted within a year. A window holds at most the days of one
    rater's year.
    """
    year = ["user_id", "year"]
    rows = counted(ratings).where("ts is not null")
    rows = rows.select("user_id", "movie_id", utc_year("ts").alias("year"), F.floor(F.col("ts") / 86400).alias("day"))
    rows = spread(rows, *year, like=ratings)

    days = rows.groupBy(*year, "day").agg(F.count(F.lit(1)).alias("n"))
    # Consecutive days keep the same distance from their number.
    island = F.col("day") - F.row_number().over(Window.partitionBy(*year).orderBy("day"))
    streaks = days.withColumn("island", island).groupBy(*year, "island").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days")
    )
    recap = streaks.groupBy(*year).agg(F.sum("n").alias("rating_count"), F.max("days").alias("longest_streak"))
    recap = materialize(recap, "recaps")

    raters = recap.groupBy("year", "rating_count").agg(F.count(F.lit(1)).alias("raters"))
    all_raters = Window.partitionBy("year")
    fewer = F.sum("raters").over(all_raters.orderBy("rating_count")) - F.col("raters")
    share = raters.select("year", "rating_count", (fewer / F.sum("raters").over(all_raters)).alias("busier_than"))

    per_movie = rows.groupBy(*year, "movie_id").agg(F.count(F.lit(1)).alias("n"))
    genres = per_movie.join(movie_genres(movies), "movie_id").groupBy(*year, "genre").agg(F.sum("n").alias("n"))
    main = genres.groupBy(*year).agg(F.min(F.struct(-F.col("n"), "genre")).alias("main"))
    return (
        recap.join(main, year, "left").join(share, ["year", "rating_count"])
        .select(*year, "rating_count", "busier_than", F.col("main.genre").alias("main_genre"), "longest_streak")
    )


YEARLY_RECAP_SQL = with_ctes(LATEST_MOVIES_CTE, MOVIE_GENRES_CTE) + f""",
r AS (SELECT user_id, movie_id, {UTC_YEAR_SQL} AS year, CAST(floor(ts / 86400) AS BIGINT) AS day
      FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, year, count(*) AS n FROM r GROUP BY ALL),
g AS (SELECT user_id, year, genre, row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, genre) AS place
      FROM r JOIN movie_genres USING (movie_id) GROUP BY user_id, year, genre),
d AS (SELECT DISTINCT user_id, year, day FROM r),
starts AS (SELECT * FROM d WHERE NOT EXISTS (
    SELECT 1 FROM d e WHERE e.user_id = d.user_id AND e.year = d.year AND e.day = d.day - 1)),
ends AS (SELECT * FROM d WHERE NOT EXISTS (
    SELECT 1 FROM d e WHERE e.user_id = d.user_id AND e.year = d.year AND e.day = d.day + 1)),
s AS (SELECT user_id, year, max(length) AS longest_streak FROM (
    SELECT a.user_id, a.year, min(b.day) - a.day + 1 AS length
    FROM starts a JOIN ends b ON a.user_id = b.user_id AND a.year = b.year AND b.day >= a.day
    GROUP BY a.user_id, a.year, a.day) GROUP BY user_id, year)
SELECT c.user_id, c.year, c.n AS rating_count,
       (rank() OVER (PARTITION BY c.year ORDER BY c.n) - 1) / count(*) OVER (PARTITION BY c.year) AS busier_than,
       g.genre AS main_genre, s.longest_streak
FROM c JOIN s USING (user_id, year) LEFT JOIN g ON g.user_id = c.user_id AND g.year = c.year AND g.place = 1
"""


def balancing_weights(groups: list[np.ndarray], raters: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    """Weight of a rating in each cell, so that each group's share of all weight is its share of raters.

    `groups` holds one array for each attribute: the number of the cell's group. Weights are products
    of one factor for each attribute, found by fitting one attribute after the other until all fit.
    """
    weights, share = np.ones(len(raters)), raters / raters.sum()
    wanted = [np.bincount(g, share) for g in groups]
    for _ in range(100_000):
        off = 0.0
        for group, want in zip(groups, wanted, strict=True):
            factor = want / np.bincount(group, weights * ratings)
            off = max(off, np.ptp(factor) / factor.max())
            weights = weights * factor[group]
        if off < 1e-12:
            return weights
    raise ArithmeticError("the groups' weights did not settle")


def balanced_means(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Per movie: rating_count, avg_rating, and balanced_avg with each group weighed by its raters.

    Only ratings by listed users count. The driver sees one row for each combination of gender, age
    group and occupation that occurs, however many raters there are.
    """
    rows = counted(ratings).select("user_id", "movie_id", "rating")
    segments = user_segments(users, occupations).na.fill(UNKNOWN, GROUPS)
    active = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(segments, "user_id")
    cells = active.groupBy(*GROUPS).agg(F.count(F.lit(1)).alias("raters"), F.sum("n").alias("ratings")).toPandas()
    if len(cells):
        groups = [np.unique(cells[g], return_inverse=True)[1] for g in GROUPS]
        cells["weight"] = balancing_weights(groups, cells["raters"].to_numpy(), cells["ratings"].to_numpy())
    else:
        cells["weight"] = np.zeros(0)
    schema = ", ".join(f"{g} string" for g in GROUPS) + ", weight double"
    found = list(cells[[*GROUPS, "weight"]].itertuples(index=False, name=None))
    weighted = segments.join(ratings.sparkSession.createDataFrame(found, schema), GROUPS).select("user_id", "weight")
    return (
        rows.join(weighted, "user_id").groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            (F.sum(F.col("weight") * F.col("rating")) / F.sum("weight")).alias("balanced_avg"),
        )
    )
