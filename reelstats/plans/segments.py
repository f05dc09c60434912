"""Mean and count by rater segment, genre, occupation and year, in long form.

Each job aggregates at the finest grain it needs before joining a dimension,
then re-aggregates. Segment rules: gender segment is the exact stored 'F'
or 'M'; age groups bin the current age; occupation is the name reached
through the current user and occupation lines, 'Unknown' when unresolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import SHOWN_GENDERS, UNKNOWN, age_group, utc_year
from reelstats.operators import dimensions as D
from reelstats.operators.aggregates import (
    collect_segment_map,
    counted,
    merge_totals,
    pivot_fixed_segments,
    rating_totals,
    with_mean,
)
from reelstats.plans.common_sql import (
    AGE_GROUP_SQL,
    LATEST_MOVIES_CTE,
    LATEST_OCCUPATIONS_CTE,
    LATEST_USERS_CTE,
    MOVIE_GENRES_CTE,
    USER_OCCUPATION_CTE,
    UTC_YEAR_SQL,
    with_ctes,
)
from reelstats.plans.rating_stats import occupation_totals


def _rated_with_time(ratings: DataFrame) -> DataFrame:
    return counted(ratings).where(F.col("ts").isNotNull()).withColumn("year", utc_year("ts"))


def _stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return with_mean(df).select(*keys, "avg_rating", "rating_count")


# ------------------------------------------------------------ movie x segment


def _movie_segment_tagged(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Counted ratings with the rater's stored gender ('' for NULL) and age group.

    Unknown users get 'Unknown' for both.
    """
    u = D.latest_users(users, ["gender", "age"]).select(
        "user_id",
        F.coalesce("gender", F.lit("")).alias("_g"),
        F.coalesce(age_group("age"), F.lit(UNKNOWN)).alias("_a"),
    )
    return (
        counted(ratings)
        .select("user_id", "movie_id", "rating")
        .join(u, on="user_id", how="left")
        .select(
            "movie_id",
            "rating",
            F.coalesce("_g", F.lit(UNKNOWN)).alias("gender"),
            F.coalesce("_a", F.lit(UNKNOWN)).alias("age_group"),
        )
    )


def movie_segment_long(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per (movie, segment kind, segment): mean and count, hidden segments included.

    Each rating is expanded into its two segment rows before the aggregate,
    so both kinds share one exchange.
    """
    tagged = _movie_segment_tagged(ratings, users)
    both = tagged.select(
        "movie_id",
        "rating",
        F.explode(
            F.array(
                F.struct(F.lit("gender").alias("kind"), F.col("gender").alias("seg")),
                F.struct(F.lit("age_group").alias("kind"), F.col("age_group").alias("seg")),
            )
        ).alias("_s"),
    ).select(
        "movie_id", F.col("_s.kind").alias("segment_kind"), F.col("_s.seg").alias("segment"), "rating"
    )
    keys = ["movie_id", "segment_kind", "segment"]
    return _stats(rating_totals(both, keys), keys)


_SEGMENT_TAGGED_SQL = with_ctes(LATEST_USERS_CTE) + f""",
tagged AS (
    SELECT r.movie_id, r.rating,
        CASE WHEN u.user_id IS NULL THEN 'Unknown' ELSE coalesce(u.gender, '') END AS gender,
        coalesce({AGE_GROUP_SQL.replace('age', 'u.age')}, 'Unknown') AS age_group
    FROM ratings r LEFT JOIN latest_users u USING (user_id)
    WHERE r.rating IS NOT NULL),
long AS (
    SELECT movie_id, 'gender' AS segment_kind, gender AS segment,
           avg(rating) AS avg_rating, count(*) AS rating_count
    FROM tagged GROUP BY movie_id, gender
    UNION ALL
    SELECT movie_id, 'age_group', age_group, avg(rating), count(*)
    FROM tagged GROUP BY movie_id, age_group)
"""

MOVIE_SEGMENT_LONG_SQL = _SEGMENT_TAGGED_SQL + "SELECT * FROM long"


def movie_segment_map(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per movie: a map of gender segment -> (mean, count) and one of age group -> (mean, count)."""
    long = movie_segment_long(ratings, users)
    kind = F.col("segment_kind")
    return long.groupBy("movie_id").agg(
        collect_segment_map("segment", kind == "gender").alias("gender_cells"),
        collect_segment_map("segment", kind == "age_group").alias("age_cells"),
    )


MOVIE_SEGMENT_MAP_SQL = _SEGMENT_TAGGED_SQL + """
SELECT movie_id,
    map_from_entries(list({'key': segment, 'value': {'avg_rating': avg_rating, 'rating_count': rating_count}})
        FILTER (WHERE segment_kind = 'gender')) AS gender_cells,
    map_from_entries(list({'key': segment, 'value': {'avg_rating': avg_rating, 'rating_count': rating_count}})
        FILTER (WHERE segment_kind = 'age_group')) AS age_cells
FROM long GROUP BY movie_id
"""


def movie_rating_by_gender_and_age(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per (movie, gender, age group) for shown segments only: F/M raters with a known age."""
    u = (
        D.latest_users(users, ["gender", "age"])
        .where(F.col("gender").isin(*SHOWN_GENDERS) & F.col("age").isNotNull())
        .select("user_id", "gender", age_group("age").alias("age_group"))
    )
    tagged = counted(ratings).select("user_id", "movie_id", "rating").join(u, on="user_id")
    keys = ["movie_id", "gender", "age_group"]
    return _stats(rating_totals(tagged, keys), keys)


MOVIE_RATING_BY_GENDER_AND_AGE_SQL = with_ctes(LATEST_USERS_CTE) + f"""
SELECT r.movie_id, u.gender, {AGE_GROUP_SQL.replace('age', 'u.age')} AS age_group,
       avg(r.rating) AS avg_rating, count(*) AS rating_count
FROM ratings r JOIN latest_users u USING (user_id)
WHERE r.rating IS NOT NULL AND u.gender IN ('F', 'M') AND u.age IS NOT NULL
GROUP BY ALL
"""


def gender_rating_gap(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, min_count: int = 5
) -> DataFrame:
    """Catalogued movies with >= min_count F and M ratings each, and f_avg - m_avg."""
    u = D.latest_users(users, ["gender"]).select("user_id", F.col("gender").alias("segment"))
    tagged = counted(ratings).select("user_id", "movie_id", "rating").join(u, on="user_id", how="left")
    cells = pivot_fixed_segments(tagged, ["movie_id"], "segment", SHOWN_GENDERS, ["f", "m"])
    current = D.latest_by_key(movies, "movie_id", columns=["title"])
    return (
        cells.where((F.col("f_count") >= min_count) & (F.col("m_count") >= min_count))
        .join(current, on="movie_id")
        .select(
            "movie_id",
            "title",
            "f_avg",
            "f_count",
            "m_avg",
            "m_count",
            (F.col("f_avg") - F.col("m_avg")).alias("gap"),
        )
    )


GENDER_RATING_GAP_SQL = with_ctes(LATEST_USERS_CTE, LATEST_MOVIES_CTE) + """,
cells AS (
    SELECT r.movie_id,
        avg(r.rating) FILTER (WHERE u.gender = 'F') AS f_avg,
        count(r.rating) FILTER (WHERE u.gender = 'F') AS f_count,
        avg(r.rating) FILTER (WHERE u.gender = 'M') AS m_avg,
        count(r.rating) FILTER (WHERE u.gender = 'M') AS m_count
    FROM ratings r LEFT JOIN latest_users u USING (user_id)
    WHERE r.rating IS NOT NULL GROUP BY r.movie_id)
SELECT c.movie_id, m.title, c.f_avg, c.f_count, c.m_avg, c.m_count, c.f_avg - c.m_avg AS gap
FROM cells c JOIN latest_movies m USING (movie_id)
WHERE c.f_count >= 5 AND c.m_count >= 5
"""

# ------------------------------------------------------------ genre x ...


def _genre_fan_out(per_movie: DataFrame, movies: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-movie totals to the current genre elements and re-aggregate."""
    genres = D.movie_genres(movies).select("movie_id", "genre")
    return merge_totals(per_movie.join(genres, on="movie_id"), ["genre", *keys])


def genre_rating_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (genre, UTC year): mean and count, each rating once per genre element."""
    per_movie_year = rating_totals(_rated_with_time(ratings), ["movie_id", "year"])
    keys = ["genre", "year"]
    return _stats(_genre_fan_out(per_movie_year, movies, ["year"]), keys)


GENRE_RATING_BY_YEAR_SQL = with_ctes(LATEST_MOVIES_CTE, MOVIE_GENRES_CTE) + f"""
SELECT g.genre, {UTC_YEAR_SQL.replace('ts', 'r.ts')} AS year,
       avg(r.rating) AS avg_rating, count(*) AS rating_count
FROM ratings r JOIN movie_genres g USING (movie_id)
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
GROUP BY ALL
"""


def genre_rating_by_gender(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Per (genre, gender) for raters whose current gender is exactly 'F' or 'M'."""
    u = (
        D.latest_users(users, ["gender"])
        .where(F.col("gender").isin(*SHOWN_GENDERS))
        .select("user_id", "gender")
    )
    tagged = counted(ratings).select("user_id", "movie_id", "rating").join(u, on="user_id")
    per_movie_gender = rating_totals(tagged, ["movie_id", "gender"])
    keys = ["genre", "gender"]
    return _stats(_genre_fan_out(per_movie_gender, movies, ["gender"]), keys)


GENRE_RATING_BY_GENDER_SQL = with_ctes(LATEST_MOVIES_CTE, MOVIE_GENRES_CTE, LATEST_USERS_CTE) + """
SELECT g.genre, u.gender, avg(r.rating) AS avg_rating, count(*) AS rating_count
FROM ratings r JOIN movie_genres g USING (movie_id) JOIN latest_users u USING (user_id)
WHERE r.rating IS NOT NULL AND u.gender IN ('F', 'M')
GROUP BY ALL
"""


def occupation_rating_by_genre(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Per (occupation name, genre): mean and count."""
    occ = D.user_occupation(users, occupations)
    tagged = (
        counted(ratings)
        .select("user_id", "movie_id", "rating")
        .join(occ, on="user_id", how="left")
        .withColumn("occupation", F.coalesce("occupation", F.lit(UNKNOWN)))
    )
    per_movie_occ = rating_totals(tagged, ["movie_id", "occupation"])
    keys = ["occupation", "genre"]
    return _stats(_genre_fan_out(per_movie_occ, movies, ["occupation"]), keys)


OCCUPATION_RATING_BY_GENRE_SQL = with_ctes(
    LATEST_MOVIES_CTE, MOVIE_GENRES_CTE, LATEST_USERS_CTE, LATEST_OCCUPATIONS_CTE, USER_OCCUPATION_CTE
) + """
SELECT coalesce(uo.occupation, 'Unknown') AS occupation, g.genre,
       avg(r.rating) AS avg_rating, count(*) AS rating_count
FROM ratings r JOIN movie_genres g USING (movie_id) LEFT JOIN user_occupation uo USING (user_id)
WHERE r.rating IS NOT NULL
GROUP BY ALL
"""

# ------------------------------------------------------------ occupation x ...


def occupation_yearly_stats(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Per (occupation name, UTC year): mean and count; ratings reduced per user and year first."""
    totals = occupation_totals(_rated_with_time(ratings), users, occupations, keys=["year"])
    return _stats(totals, ["occupation", "year"])


OCCUPATION_YEARLY_STATS_SQL = with_ctes(
    LATEST_USERS_CTE, LATEST_OCCUPATIONS_CTE, USER_OCCUPATION_CTE
) + f"""
SELECT coalesce(uo.occupation, 'Unknown') AS occupation, {UTC_YEAR_SQL.replace('ts', 'r.ts')} AS year,
       avg(r.rating) AS avg_rating, count(*) AS rating_count
FROM ratings r LEFT JOIN user_occupation uo USING (user_id)
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
GROUP BY ALL
"""


def occupation_age_group_matrix(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Per (occupation name, age group): mean and count; 'Unknown' for unresolved raters."""
    per_user = rating_totals(counted(ratings), ["user_id"])
    u = D.latest_users(users, ["age", "occupation_id"])
    occ = D.latest_occupations(occupations)
    profile = u.join(occ, on="occupation_id", how="left").select(
        "user_id", "occupation", age_group("age").alias("age_group")
    )
    resolved = per_user.join(profile, on="user_id", how="left").select(
        F.coalesce("occupation", F.lit(UNKNOWN)).alias("occupation"),
        F.coalesce("age_group", F.lit(UNKNOWN)).alias("age_group"),
        "rating_sum",
        "rating_count",
    )
    keys = ["occupation", "age_group"]
    return _stats(merge_totals(resolved, keys), keys)


OCCUPATION_AGE_GROUP_MATRIX_SQL = with_ctes(
    LATEST_USERS_CTE, LATEST_OCCUPATIONS_CTE
) + f"""
SELECT coalesce(o.occupation, 'Unknown') AS occupation,
       coalesce({AGE_GROUP_SQL.replace('age', 'u.age')}, 'Unknown') AS age_group,
       avg(r.rating) AS avg_rating, count(*) AS rating_count
FROM ratings r LEFT JOIN latest_users u USING (user_id)
LEFT JOIN latest_occupations o ON u.occupation_id = o.occupation_id
WHERE r.rating IS NOT NULL
GROUP BY ALL
"""
