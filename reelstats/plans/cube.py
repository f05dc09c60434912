"""Mean rating and count for all combinations and subtotals of five dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN, age_group, gender_segment, utc_year
from reelstats.operators.aggregates import counted, merge_totals, rating_totals
from reelstats.operators.dimensions import latest_by_key, latest_users, movie_genres
from reelstats.plans.common_sql import AGE_GROUP_SQL, LATEST_MOVIES_CTE, LATEST_USERS_CTE, MOVIE_GENRES_CTE, with_ctes
from reelstats.session import materialize

DIMENSIONS = ["gender", "age_group", "genre", "release_decade", "year"]


def release_decade(title: str) -> Column:
    """'1990s' for a title that ends in '(1990)' to '(1999)', spaces aside; 'Unknown' without a year."""
    decade = F.regexp_extract(title, r"\(([0-9]{3})[0-9]\) *\z", 1)
    return F.when(decade != "", F.concat(decade, F.lit("0s"))).otherwise(UNKNOWN)


def _subtotals(fine: DataFrame, always: list[str]) -> DataFrame:
    """Totals for every subset of the dimensions other than genre, each together with `always`."""
    free = [d for d in DIMENSIONS if d != "genre"]
    sets = [[*always, *some] for n in range(len(free) + 1) for some in combinations(free, n)]
    grouped = fine.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in [*always, *free]])
    return grouped.agg(F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count"))


def rating_cube(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """One row for every combination of values in each of the 32 subsets of DIMENSIONS.

    Dimensions outside the subset are NULL. With genre in it, a rating counts once for each element of
    its movie's genre list; without it, once. The ratings are read once, into totals by movie, year and
    the rater's attributes; their number is bounded by the catalogue, so subtotals cost next to nothing.
    """
    raters = latest_users(users, ["gender", "age"]).select(
        "user_id", gender_segment("gender").alias("gender"), age_group("age").alias("age_group")
    )
    rows = counted(ratings).where("ts is not null").select("user_id", "movie_id", "rating", utc_year("ts").alias("year"))
    known = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("gender", "age_group")]
    tagged = rows.join(raters, "user_id", "left").select("movie_id", "year", "rating", *known)
    cells = materialize(rating_totals(tagged, ["movie_id", "year", "gender", "age_group"]), "cube-cells")

    decades = latest_by_key(movies, "movie_id", columns=["title"]).select("movie_id", release_decade("title").alias("release_decade"))
    dated = cells.join(decades, "movie_id", "left").withColumn("release_decade", F.coalesce("release_decade", F.lit(UNKNOWN)))
    free = [d for d in DIMENSIONS if d != "genre"]
    plain = _subtotals(merge_totals(dated, free), []).withColumn("genre", F.lit(None).cast("string"))
    genres = _subtotals(merge_totals(dated.join(movie_genres(movies).select("movie_id", "genre"), "movie_id"), DIMENSIONS), ["genre"])
    return plain.unionByName(genres).where("rating_count > 0").select(
        *DIMENSIONS, "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating")
    )


RATING_CUBE_SQL = with_ctes(LATEST_USERS_CTE, LATEST_MOVIES_CTE, MOVIE_GENRES_CTE) + f""",
d AS (SELECT movie_id, coalesce(nullif(regexp_extract(title, '\\(([0-9]{{3}})[0-9]\\) *$', 1), '') || '0s', 'Unknown') AS release_decade
      FROM latest_movies),
r AS (SELECT r.movie_id, r.rating, CAST(year(epoch_ms(r.ts * 1000)) AS INTEGER) AS year,
             CASE WHEN gender IN ('F', 'M') THEN gender ELSE 'Unknown' END AS gender,
             coalesce({AGE_GROUP_SQL}, 'Unknown') AS age_group,
             coalesce(release_decade, 'Unknown') AS release_decade
      FROM ratings r LEFT JOIN latest_users u USING (user_id) LEFT JOIN d USING (movie_id)
      WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL)
SELECT gender, age_group, NULL::VARCHAR AS genre, release_decade, year, count(*) AS rating_count, avg(rating) AS avg_rating
FROM r GROUP BY CUBE (gender, age_group, release_decade, year)
UNION ALL
SELECT gender, age_group, genre, release_decade, year, count(*), avg(rating)
FROM r JOIN movie_genres USING (movie_id) GROUP BY genre, CUBE (gender, age_group, release_decade, year)
"""
