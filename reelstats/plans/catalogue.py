"""Jobs over the movie catalogue: one id for each film, and genres that go together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import split_genres
from reelstats.operators.aggregates import merge_totals
from reelstats.operators.dimensions import latest_by_key
from reelstats.plans.common_sql import LATEST_MOVIES_CTE, MOVIE_GENRES_CTE, with_ctes
from reelstats.plans.rating_stats import movie_totals
from reelstats.session import materialize
from reelstats.sources.sinks import publish_parquet

_TITLE = r"(?s)\A(.*)\(([0-9]{4})\) *\z"


def film_name(title: str) -> Column:
    """A title's name and year in one spelling: lower case, single spaces, 'the' in front; NULL without a year."""
    name = F.trim(F.regexp_replace(F.lower(F.regexp_extract(title, _TITLE, 1)), " +", " "))
    name = F.regexp_replace(name, r"(?s)\A(.*), the\z", "the $1")
    return F.when(F.col(title).rlike(_TITLE), F.struct(name.alias("name"), F.regexp_extract(title, _TITLE, 2).alias("year")))


def film_ids(movies: DataFrame) -> DataFrame:
    """(movie_id, film_id): ids whose current titles have the same name and year share the lowest of them."""
    named = latest_by_key(movies, "movie_id", columns=["title"]).select("movie_id", film_name("title").alias("film"))
    first = named.where("film is not null").groupBy("film").agg(F.min("movie_id").alias("film_id"))
    return named.join(first, "film", "left").select("movie_id", F.coalesce("film_id", "movie_id").alias("film_id"))


def catalogue_merge(ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Films (film_id, movie_ids, rating_count, avg_rating), rated or not, with the ratings of all their ids.

    Writes `film_ids`, the map from movie_id to film_id, and `ratings` with film_id in place of
    movie_id. Ratings of ids that aren't in the catalogue belong to no film and are left out.
    """
    spark, base = ratings.sparkSession, out_dir.rstrip("/")
    films = spark.read.parquet(publish_parquet(film_ids(movies), f"{base}/film_ids"))
    others = [c for c in ratings.columns if c != "movie_id"]
    publish_parquet(ratings.join(films, "movie_id").select("film_id", *others), f"{base}/ratings")
    per_film = films.join(movie_totals(ratings), "movie_id", "left").groupBy("film_id").agg(
        F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
        F.sum("rating_sum").alias("rating_sum"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).alias("rating_count"),
    )
    return per_film.select(
        "film_id", "movie_ids", "rating_count", F.try_divide("rating_sum", "rating_count").alias("avg_rating")
    )


CATALOGUE_MERGE_SQL = with_ctes(LATEST_MOVIES_CTE) + r""",
t AS (SELECT movie_id, regexp_extract(title, '^(.*)\(([0-9]{4})\) *$', 2, 's') AS year,
             trim(regexp_replace(lower(regexp_extract(title, '^(.*)\(([0-9]{4})\) *$', 1, 's')), ' +', ' ', 'g'), ' ') AS name
      FROM latest_movies),
k AS (SELECT movie_id, CASE WHEN coalesce(year, '') = '' THEN movie_id::VARCHAR
             WHEN name LIKE '%, the' THEN year || ':the ' || name[:-6] ELSE year || ':' || name END AS film FROM t),
s AS (SELECT movie_id, sum(rating) AS total, count(rating) AS n FROM ratings GROUP BY ALL)
SELECT min(movie_id) AS film_id, list(movie_id ORDER BY movie_id) AS movie_ids,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rating_count, CASE WHEN sum(n) > 0 THEN sum(total) / sum(n) END AS avg_rating
FROM k LEFT JOIN s USING (movie_id) GROUP BY film
"""


def genre_co_occurrence(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Pairs of genres that a current catalogue line lists together, with their movies and ratings.

    A movie counts once for each pair, however often it repeats a genre; genre_a comes first by code
    point. The mean is over ratings, not over movies.
    """
    lists = latest_by_key(movies, "movie_id", columns=["genres"]).select(
        "movie_id", F.array_distinct(split_genres("genres")).alias("all")
    )
    pairs = lists.select("movie_id", "all", F.explode("all").alias("genre_a"))
    pairs = pairs.select("movie_id", "genre_a", F.explode("all").alias("genre_b")).where("genre_a < genre_b")
    rated = materialize(pairs.join(movie_totals(ratings), "movie_id", "left"), "genre-pairs")
    movies_of = rated.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movie_count"))
    return movies_of.join(merge_totals(rated, ["genre_a", "genre_b"]), ["genre_a", "genre_b"]).select(
        "genre_a", "genre_b", "movie_count", F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
        F.try_divide("rating_sum", "rating_count").alias("avg_rating"),
    )


GENRE_CO_OCCURRENCE_SQL = with_ctes(LATEST_MOVIES_CTE, MOVIE_GENRES_CTE) + """,
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
s AS (SELECT movie_id, sum(rating) AS total, count(rating) AS n FROM ratings GROUP BY ALL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rating_count, CASE WHEN sum(n) > 0 THEN sum(total) / sum(n) END AS avg_rating
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre LEFT JOIN s ON s.movie_id = a.movie_id
GROUP BY ALL
"""
