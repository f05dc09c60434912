"""Approximate statistics with stated error bounds, cheaper than exact answers.

* Distinct raters per movie: HyperLogLog sketches that start small and grow
  with a movie's raters, up to a fixed size; they merge map-side, so a hot
  movie costs one sketch per task and a rarely rated one a few bytes.
* Median per movie: the Greenwald-Khanna sketch of ``percentile_approx``
  with a rank error of n / accuracy.
* Quartiles per genre: scores take few distinct values, so the exact
  quantiles come from a histogram of (genre, score) counts and a running sum
  over at most a few dozen rows per genre; nothing is sorted per rating.
* Heavy hitters: per-movie counts are a map-side combined hash aggregate
  (one pass over ratings; memory bounded by the distinct movies per task)
  and the threshold comes from a scalar subquery over those counts.
* Sampled yearly stats: each row is drawn by a hash of its place and a seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import utc_year
from reelstats.operators.aggregates import counted
from reelstats.operators.dimensions import movie_genres


def approx_distinct_raters_per_movie(ratings: DataFrame, log2_slots: int = 14) -> DataFrame:
    """Estimated distinct raters per movie (standard error about 0.8% with 2^14 slots)."""
    return counted(ratings).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_slots))
        .cast("double").alias("approx_raters")
    )


def approx_median_rating_per_movie(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and an approximate median score (rank error <= n / accuracy) per movie."""
    return counted(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"),
    )


def approx_heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all counted ratings, with their counts."""
    per_movie = counted(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_movie.agg(F.sum("n")).scalar()
    return per_movie.where(F.col("n") >= F.lit(share) * total).select(
        "movie_id", F.col("n").cast("double").alias("approx_count")
    )


def rating_quantiles_by_genre(
    ratings: DataFrame, movies: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Per genre: count and the score at each quantile (rank ceil(q n) in ascending order).

    Ratings fan out to every genre element of the movie's current line, a
    repeated genre counting twice, exactly as in the genre statistics.
    """
    per_value = counted(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    genres = movie_genres(movies).select("movie_id", "genre")
    hist = per_value.join(genres, on="movie_id").groupBy("genre", "rating").agg(
        F.sum("n").alias("n")
    )
    w = Window.partitionBy("genre")
    running = hist.withColumn(
        "_through", F.sum("n").over(w.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_total", F.sum("n").over(w))
    picks = []
    for q in quantiles:
        # The smallest score whose running count reaches q * n.
        reached = F.col("_through") >= F.lit(q) * F.col("_total")
        picks.append(F.min(F.when(reached, F.col("rating"))).alias(f"q{int(round(q * 100))}"))
    return running.groupBy("genre").agg(F.max("_total").cast("bigint").alias("rating_count"), *picks)


def with_row_place(rows: DataFrame) -> DataFrame:
    """Rows read from files, with ``_place``: a hash of the file's name and the row's number in it."""
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return rows.select("*", place.alias("_place"))


def sampled_yearly_stats(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per UTC year: estimated count (sampled / fraction) and mean, from a row sample.

    A row is in the sample if a hash of ``_place`` (see :func:`with_row_place`)
    and the seed falls below ``fraction``, so the sample is the same however
    the files are split into tasks.
    """
    drawn = F.pmod(F.xxhash64("_place", F.lit(seed)), F.lit(1 << 40)) < int(fraction * (1 << 40))
    sample = counted(ratings).where(F.col("ts").isNotNull() & drawn).select("ts", "rating")
    return sample.groupBy(utc_year("ts").alias("year")).agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_count"),
        F.avg("rating").alias("est_avg"),
    )
