"""Current dimensions, segment labels, enrichment and key coverage.

Dimension files are append-style: a later line for the same id replaces the
earlier one. These jobs expose the current state, label users with report
segments, attach everything to the fact rows, and list the keys that do not
resolve in either direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN, age_group, gender_segment, utc_year
from reelstats.operators import dimensions as D
from reelstats.operators.aggregates import counted
from reelstats.plans.common_sql import (
    AGE_GROUP_SQL,
    LATEST_MOVIES_CTE,
    LATEST_OCCUPATIONS_CTE,
    LATEST_USERS_CTE,
    UTC_YEAR_SQL,
    with_ctes,
)


def latest_users(users: DataFrame) -> DataFrame:
    """One row per user_id: every column of its line with the largest line_no."""
    return D.latest_users(users).select(
        "user_id", "gender", "age", "occupation_id", "zip_code", "line_no"
    )


LATEST_USERS_SQL = with_ctes(LATEST_USERS_CTE) + "SELECT * FROM latest_users"


def latest_movies(movies: DataFrame) -> DataFrame:
    """One row per movie_id from its last catalogue line, genres as a list."""
    return D.latest_movies(movies)


LATEST_MOVIES_SQL = with_ctes(LATEST_MOVIES_CTE) + """
SELECT movie_id, title, string_split(coalesce(genres, ''), '|') AS genre_list, line_no
FROM latest_movies
"""


def movie_genres_exploded(movies: DataFrame) -> DataFrame:
    """One row per element of each current genre list, with its 1-based position."""
    return D.movie_genres(movies)


MOVIE_GENRES_EXPLODED_SQL = with_ctes(LATEST_MOVIES_CTE) + """
SELECT movie_id, CAST(generate_subscripts(g, 1) AS INTEGER) AS genre_pos, unnest(g) AS genre
FROM (SELECT movie_id, string_split(coalesce(genres, ''), '|') AS g FROM latest_movies)
"""


def user_segments(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Current users with gender segment, age group and occupation name."""
    u = D.latest_users(users, ["gender", "age", "occupation_id"])
    occ = D.latest_occupations(occupations)
    return u.join(occ, on="occupation_id", how="left").select(
        "user_id",
        gender_segment("gender").alias("gender_segment"),
        age_group("age").alias("age_group"),
        F.coalesce("occupation", F.lit(UNKNOWN)).alias("occupation"),
    )


USER_SEGMENTS_SQL = with_ctes(LATEST_USERS_CTE, LATEST_OCCUPATIONS_CTE) + f"""
SELECT u.user_id,
       CASE WHEN u.gender IN ('F', 'M') THEN u.gender END AS gender_segment,
       {AGE_GROUP_SQL} AS age_group,
       coalesce(o.occupation, 'Unknown') AS occupation
FROM latest_users u LEFT JOIN latest_occupations o USING (occupation_id)
"""


def rater_profiles(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Per current user: stored gender, age group and occupation, as fact-side labels.

    ``_known`` is always true; after a left join it tells a listed user
    with NULL attributes from an unknown user.
    """
    u = D.latest_users(users, ["gender", "age", "occupation_id"])
    occ = D.latest_occupations(occupations)
    return u.join(occ, on="occupation_id", how="left").select(
        "user_id",
        F.col("gender").alias("_gender"),
        F.coalesce(age_group("age"), F.lit(UNKNOWN)).alias("_age_group"),
        F.coalesce("occupation", F.lit(UNKNOWN)).alias("_occupation"),
        F.lit(True).alias("_known"),
    )


def enrich_ratings(
    ratings: DataFrame, profiles: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Attach rater labels, current title and genres, and the UTC year to each rating.

    Works on a batch or a streaming ``ratings`` frame: the dimensions are
    static frames joined by key.
    """
    joined = ratings.join(profiles, on="user_id", how="left").join(
        catalogue.select("movie_id", F.col("title").alias("_title"), F.col("genre_list").alias("_genres")),
        on="movie_id",
        how="left",
    )
    return joined.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        utc_year("ts").alias("year"),
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN)).otherwise(F.col("_gender")).alias("gender"),
        F.coalesce("_age_group", F.lit(UNKNOWN)).alias("age_group"),
        F.coalesce("_occupation", F.lit(UNKNOWN)).alias("occupation"),
        F.col("_title").alias("title"),
        F.col("_genres").alias("genre_list"),
    )


def enriched_ratings(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Every rating row (NULL scores and repeats kept) with labels and defaults."""
    return enrich_ratings(
        ratings.select("user_id", "movie_id", "rating", "ts"),
        rater_profiles(users, occupations),
        D.latest_movies(movies),
    )


ENRICHED_RATINGS_SQL = with_ctes(LATEST_USERS_CTE, LATEST_OCCUPATIONS_CTE, LATEST_MOVIES_CTE) + f"""
SELECT r.user_id, r.movie_id, r.rating, r.ts,
       CASE WHEN r.ts IS NOT NULL THEN {UTC_YEAR_SQL.replace('ts', 'r.ts')} END AS year,
       CASE WHEN u.user_id IS NULL THEN 'Unknown' ELSE u.gender END AS gender,
       coalesce({AGE_GROUP_SQL.replace('age', 'u.age')}, 'Unknown') AS age_group,
       coalesce(o.occupation, 'Unknown') AS occupation,
       m.title AS title,
       CASE WHEN m.movie_id IS NOT NULL
            THEN string_split(coalesce(m.genres, ''), '|') END AS genre_list
FROM ratings r
LEFT JOIN latest_users u ON r.user_id = u.user_id
LEFT JOIN latest_occupations o ON u.occupation_id = o.occupation_id
LEFT JOIN latest_movies m ON r.movie_id = m.movie_id
"""


def _differs(c: str):
    """True when the values of ``c`` in a group are not all equal (NULL counts as a value)."""
    some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | some_null


def movie_catalogue_conflicts(movies: DataFrame) -> DataFrame:
    """Movie ids listed more than once, whether their lines disagree, and the last line."""
    grouped = movies.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        _differs("title").alias("titles_differ"),
        _differs("genres").alias("genres_differ"),
        F.max_by(F.struct("title", "genres"), "line_no").alias("_last"),
    )
    return grouped.where(F.col("line_count") > 1).select(
        "movie_id",
        "line_count",
        "titles_differ",
        "genres_differ",
        F.col("_last.title").alias("last_title"),
        F.col("_last.genres").alias("last_genres"),
    )


MOVIE_CATALOGUE_CONFLICTS_SQL = with_ctes(LATEST_MOVIES_CTE) + """
SELECT g.movie_id, g.line_count, g.titles_differ, g.genres_differ,
       l.title AS last_title, l.genres AS last_genres
FROM (
    SELECT movie_id, count(*) AS line_count,
           count(DISTINCT coalesce('v' || title, 'n')) > 1 AS titles_differ,
           count(DISTINCT coalesce('v' || genres, 'n')) > 1 AS genres_differ
    FROM movies GROUP BY movie_id HAVING count(*) > 1) g
JOIN latest_movies l USING (movie_id)
"""


def user_dimension_issues(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Current users whose attributes cannot feed the reports as they are."""
    per_user = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max_by(F.struct("gender", "age", "occupation_id"), "line_no").alias("_u"),
    )
    occ_ids = D.latest_occupations(occupations).select(
        F.col("occupation_id").alias("_occ_id"), F.lit(True).alias("_listed")
    )
    u = per_user.select(
        "user_id",
        "_lines",
        F.col("_u.gender").alias("gender"),
        F.col("_u.age").alias("age"),
        F.col("_u.occupation_id").alias("occupation_id"),
    )
    joined = u.join(occ_ids, u.occupation_id == occ_ids._occ_id, "left")
    issues = F.filter(
        F.array(
            F.when(F.col("_lines") > 1, F.lit("duplicate")),
            F.when(~F.coalesce(F.col("gender").isin("F", "M"), F.lit(False)), F.lit("gender")),
            F.when(F.col("age").isNull(), F.lit("age")),
            F.when(F.col("_listed").isNull(), F.lit("occupation")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("user_id", issues.alias("issues")).where(F.size("issues") > 0)


USER_DIMENSION_ISSUES_SQL = with_ctes(LATEST_USERS_CTE, LATEST_OCCUPATIONS_CTE) + """
SELECT user_id, issues FROM (
    SELECT u.user_id,
        list_filter([
            CASE WHEN n.lines > 1 THEN 'duplicate' END,
            CASE WHEN u.gender IS NULL OR u.gender NOT IN ('F', 'M') THEN 'gender' END,
            CASE WHEN u.age IS NULL THEN 'age' END,
            CASE WHEN o.occupation_id IS NULL THEN 'occupation' END], lambda x: x IS NOT NULL) AS issues
    FROM latest_users u
    JOIN (SELECT user_id, count(*) AS lines FROM users GROUP BY user_id) n USING (user_id)
    LEFT JOIN latest_occupations o ON u.occupation_id = o.occupation_id)
WHERE len(issues) > 0
"""


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogued movies with no counted rating, with their current title."""
    rated = counted(ratings).select("movie_id").distinct()
    current = D.latest_by_key(movies, "movie_id", columns=["title"])
    return current.join(rated, on="movie_id", how="left_anti")


UNRATED_MOVIES_SQL = with_ctes(LATEST_MOVIES_CTE) + """
SELECT movie_id, title FROM latest_movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL)
"""


def inactive_users(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Listed users with no counted rating, with their current attributes."""
    active = counted(ratings).select("user_id").distinct()
    current = D.latest_by_key(
        users, "user_id", columns=["gender", "age", "occupation_id", "zip_code"]
    )
    return current.join(active, on="user_id", how="left_anti")


INACTIVE_USERS_SQL = with_ctes(LATEST_USERS_CTE) + """
SELECT user_id, gender, age, occupation_id, zip_code FROM latest_users
WHERE user_id NOT IN (SELECT user_id FROM ratings WHERE rating IS NOT NULL)
"""


def unknown_key_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """User and movie ids used by ratings but absent from their dimension.

    Ratings are counted per id first (a partial aggregate), so the anti-joins
    compare id lists, not rating rows.
    """
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_rows"))
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_rows"))
    bad_users = per_user.join(users.select("user_id"), on="user_id", how="left_anti").select(
        F.lit("user").alias("id_kind"), F.col("user_id").alias("id"), "rating_rows"
    )
    bad_movies = per_movie.join(movies.select("movie_id"), on="movie_id", how="left_anti").select(
        F.lit("movie").alias("id_kind"), F.col("movie_id").alias("id"), "rating_rows"
    )
    return bad_users.unionByName(bad_movies)


UNKNOWN_KEY_RATINGS_SQL = """
SELECT 'user' AS id_kind, user_id AS id, count(*) AS rating_rows FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 'movie' AS id_kind, movie_id AS id, count(*) AS rating_rows FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""
