"""Best-of lists: top-k movies overall, per genre, per year, and a shrunk-mean ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import utc_year
from reelstats.operators import dimensions as D
from reelstats.operators.aggregates import counted, rating_totals, with_mean
from reelstats.operators.ordering import global_rank, top_k, top_k_per_group
from reelstats.plans.common_sql import LATEST_MOVIES_CTE, UTC_YEAR_SQL, with_ctes
from reelstats.plans.rating_stats import movie_totals


def catalogued_movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogued movie id (current line): title, genre list, mean and count."""
    stats = with_mean(movie_totals(ratings), keep_sum=True)
    return stats.join(D.latest_movies(movies).drop("line_no"), on="movie_id")


def top_movies_min_count(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_count: int = 5
) -> DataFrame:
    """The k best catalogued movies by mean among those with >= min_count ratings."""
    qualified = catalogued_movie_stats(ratings, movies).where(F.col("rating_count") >= min_count)
    best = top_k(qualified, [F.desc("avg_rating"), F.asc("movie_id")], k)
    # At most k rows remain, so numbering them in one window is bounded.
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("avg_rating"), F.asc("movie_id"))).cast("int"),
    )
    return ranked.select("rank", "movie_id", "title", "avg_rating", "rating_count")


TOP_MOVIES_MIN_COUNT_SQL = with_ctes(LATEST_MOVIES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY s.avg_rating DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, m.title, s.avg_rating, s.rating_count
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s
JOIN latest_movies m USING (movie_id)
WHERE s.rating_count >= 5
ORDER BY rank LIMIT 10
"""


def top_movie_per_genre(ratings: DataFrame, movies: DataFrame, min_count: int = 5) -> DataFrame:
    """Per genre: the qualifying movie with the best mean, ties to the lower id.

    The pick is a ``max_by`` aggregate per genre (partial + final, no sort).
    """
    qualified = catalogued_movie_stats(ratings, movies).where(F.col("rating_count") >= min_count)
    per_genre = qualified.select(
        F.explode(F.array_distinct("genre_list")).alias("genre"),
        "movie_id",
        "title",
        "avg_rating",
        "rating_count",
    )
    best = per_genre.groupBy("genre").agg(
        F.max_by(
            F.struct("movie_id", "title", "avg_rating", "rating_count"),
            F.struct(F.col("avg_rating"), -F.col("movie_id")),
        ).alias("_b")
    )
    return best.select(
        "genre",
        F.col("_b.movie_id").alias("movie_id"),
        F.col("_b.title").alias("title"),
        F.col("_b.avg_rating").alias("avg_rating"),
        F.col("_b.rating_count").alias("rating_count"),
    )


TOP_MOVIE_PER_GENRE_SQL = with_ctes(LATEST_MOVIES_CTE) + """,
s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 5),
g AS (SELECT DISTINCT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS genre
      FROM latest_movies),
c AS (SELECT g.genre, s.movie_id, m.title, s.avg_rating, s.rating_count,
             row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.movie_id) AS rn
      FROM s JOIN g USING (movie_id) JOIN latest_movies m USING (movie_id))
SELECT genre, movie_id, title, avg_rating, rating_count FROM c WHERE rn = 1
"""


def top_movies_per_year(ratings: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC year: the k most-rated catalogued movies, ties to the lower id."""
    catalogued = movies.select("movie_id").distinct()
    rows = (
        counted(ratings)
        .where(F.col("ts").isNotNull())
        .select("movie_id", utc_year("ts").alias("year"), "rating")
    )
    per_year = with_mean(rating_totals(rows, ["year", "movie_id"])).join(
        catalogued, on="movie_id", how="left_semi"
    )
    ranked = top_k_per_group(
        per_year, ["year"], [F.desc("rating_count"), F.asc("movie_id")], k
    )
    return ranked.select("year", "rank", "movie_id", "rating_count", "avg_rating")


TOP_MOVIES_PER_YEAR_SQL = f"""
WITH s AS (
    SELECT {UTC_YEAR_SQL} AS year, movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
      AND movie_id IN (SELECT movie_id FROM movies)
    GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY rating_count DESC, movie_id)
                     AS INTEGER) AS rank FROM s)
SELECT year, rank, movie_id, rating_count, avg_rating FROM r WHERE rank <= 3
"""


def weighted_mean_ranking(ratings: DataFrame, movies: DataFrame, m: float = 5) -> DataFrame:
    """Rank catalogued movies by (n R + m C) / (n + m), C the mean over all of their ratings.

    C is a scalar subquery over the per-movie totals; the ranking is a
    distributed global numbering, not a single-partition window.
    """
    stats = catalogued_movie_stats(ratings, movies)
    overall = stats.agg((F.sum("rating_sum") / F.sum("rating_count")).alias("c"))
    n = F.col("rating_count")
    weighted = stats.withColumn(
        "weighted_avg", (n * F.col("avg_rating") + F.lit(m) * overall.scalar()) / (n + F.lit(m))
    )
    ranked = global_rank(weighted, [F.desc("weighted_avg"), F.asc("movie_id")])
    return ranked.select("rank", "movie_id", "title", "rating_count", "avg_rating", "weighted_avg")


WEIGHTED_MEAN_RANKING_SQL = with_ctes(LATEST_MOVIES_CTE) + """,
s AS (SELECT r.movie_id, avg(r.rating) AS avg_rating, count(*) AS rating_count
      FROM ratings r JOIN latest_movies USING (movie_id)
      WHERE r.rating IS NOT NULL GROUP BY r.movie_id),
c AS (SELECT avg(r.rating) AS c FROM ratings r
      WHERE r.rating IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM movies)),
w AS (SELECT s.*, (s.rating_count * s.avg_rating + 5 * c.c) / (s.rating_count + 5) AS weighted_avg
      FROM s, c)
SELECT row_number() OVER (ORDER BY weighted_avg DESC, movie_id) AS rank,
       w.movie_id, m.title, w.rating_count, w.avg_rating, w.weighted_avg
FROM w JOIN latest_movies m USING (movie_id)
"""
