"""Runnable jobs: each function takes a SparkSession and the folder holding the
tables, and returns the job's result as a DataFrame.

These are thin: they scan the tables the job reads and hand them to the
DataFrame-level functions in :mod:`reelstats.plans`, :mod:`reelstats.sources`
and :mod:`reelstats.streaming`, which hold the logic. Jobs that write output
(reports, loads, stores, streams) write it under a fresh folder inside the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans import (
    activity,
    approximate,
    catalogue,
    cube,
    deliveries,
    delivery_store,
    dimensions,
    liked_rules,
    loading,
    models,
    monitoring,
    quality,
    ranking,
    raters,
    rating_stats,
    recommend,
    release,
    reports,
    segments,
    similarity,
    stateful,
)
from reelstats.session import scratch_path
from reelstats.sources import text
from reelstats.sources.raw_lines import folder_name
from reelstats.sources.tables import TableSet


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return rating_stats.movie_rating_stats(t.ratings, t.movies)


def top_rated_movie(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    t = TableSet(spark, root)
    return rating_stats.top_rated_movie(t.ratings, t.movies, min_count)


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return rating_stats.genre_rating_stats(t.ratings, t.movies)


def movie_rating_by_gender(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return rating_stats.movie_rating_by_gender(t.ratings, t.users, t.movies)


def movie_rating_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return rating_stats.movie_rating_by_age_group(t.ratings, t.users, t.movies)


def occupation_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return rating_stats.occupation_rating_stats(t.ratings, t.users, t.occupations)


def yearly_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return rating_stats.yearly_rating_stats(t.ratings)


# ---------------------------------------------------------------- dimensions


def latest_users(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.latest_users(TableSet(spark, root).users)


def latest_movies(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.latest_movies(TableSet(spark, root).movies)


def movie_genres_exploded(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.movie_genres_exploded(TableSet(spark, root).movies)


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return dimensions.user_segments(t.users, t.occupations)


def enriched_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return dimensions.enriched_ratings(t.ratings, t.users, t.occupations, t.movies)


def movie_catalogue_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.movie_catalogue_conflicts(TableSet(spark, root).movies)


def user_dimension_issues(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return dimensions.user_dimension_issues(t.users, t.occupations)


def unrated_movies(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return dimensions.unrated_movies(t.movies, t.ratings)


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return dimensions.inactive_users(t.users, t.ratings)


def unknown_key_ratings(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return dimensions.unknown_key_ratings(t.ratings, t.users, t.movies)


# ---------------------------------------------------------------- segments


def movie_segment_long(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return segments.movie_segment_long(t.ratings, t.users)


def movie_segment_map(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return segments.movie_segment_map(t.ratings, t.users)


def movie_rating_by_gender_and_age(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return segments.movie_rating_by_gender_and_age(t.ratings, t.users)


def gender_rating_gap(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    t = TableSet(spark, root)
    return segments.gender_rating_gap(t.ratings, t.users, t.movies, min_count)


def genre_rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return segments.genre_rating_by_year(t.ratings, t.movies)


def genre_rating_by_gender(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return segments.genre_rating_by_gender(t.ratings, t.movies, t.users)


def occupation_rating_by_genre(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return segments.occupation_rating_by_genre(t.ratings, t.users, t.occupations, t.movies)


def occupation_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return segments.occupation_yearly_stats(t.ratings, t.users, t.occupations)


def occupation_age_group_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return segments.occupation_age_group_matrix(t.ratings, t.users, t.occupations)


# ---------------------------------------------------------------- activity


def monthly_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_rating_stats(TableSet(spark, root).ratings)


def movie_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    return activity.movie_yearly_stats(TableSet(spark, root).ratings)


def movie_monthly_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return activity.movie_monthly_running_totals(TableSet(spark, root).ratings)


def user_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_cohort_activity(TableSet(spark, root).ratings)


def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return activity.user_rating_stats(t.ratings, t.users)


def rating_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return activity.rating_value_histogram(TableSet(spark, root).ratings)


def distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return activity.distinct_raters_per_movie(TableSet(spark, root).ratings)


def shard_audit(spark: SparkSession, root: str) -> DataFrame:
    return activity.shard_audit(TableSet(spark, root).ratings)


def user_rating_sessions(
    spark: SparkSession, root: str, gap: int = 1800, work_dir: str | None = None
) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "sessions")
    return activity.user_rating_sessions(TableSet(spark, root).ratings, gap, work_dir=work_dir)


# ---------------------------------------------------------------- ranking


def top_movies_min_count(
    spark: SparkSession, root: str, k: int = 10, min_count: int = 5
) -> DataFrame:
    t = TableSet(spark, root)
    return ranking.top_movies_min_count(t.ratings, t.movies, k, min_count)


def top_movie_per_genre(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    t = TableSet(spark, root)
    return ranking.top_movie_per_genre(t.ratings, t.movies, min_count)


def top_movies_per_year(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    t = TableSet(spark, root)
    return ranking.top_movies_per_year(t.ratings, t.movies, k)


def weighted_mean_ranking(spark: SparkSession, root: str, m: float = 5) -> DataFrame:
    t = TableSet(spark, root)
    return ranking.weighted_mean_ranking(t.ratings, t.movies, m)


# ---------------------------------------------------------------- quality


def repeated_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_rating_rows(TableSet(spark, root).ratings)


def rerated_pairs(spark: SparkSession, root: str) -> DataFrame:
    return quality.rerated_pairs(TableSet(spark, root).ratings)


def latest_rating_per_user_movie(spark: SparkSession, root: str) -> DataFrame:
    return quality.latest_rating_per_user_movie(TableSet(spark, root).ratings)


def current_movie_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.current_movie_stats(TableSet(spark, root).ratings)


# ---------------------------------------------------------------- loads


def load_rating_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    raw = TableSet(spark, root).raw_lines
    return loading.load_lines(raw, "ratings", scratch_path(spark, "load_rating_lines"), strict)


def load_movie_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    raw = TableSet(spark, root).raw_lines
    return loading.load_lines(raw, "movies", scratch_path(spark, "load_movie_lines"), strict)


def load_user_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    raw = TableSet(spark, root).raw_lines
    return loading.load_lines(raw, "users", scratch_path(spark, "load_user_lines"), strict)


def load_occupation_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    raw = TableSet(spark, root).raw_lines
    return loading.load_lines(
        raw, "occupations", scratch_path(spark, "load_occupation_lines"), strict
    )


def rating_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return loading.rating_line_quarantine(TableSet(spark, root).raw_lines)


# ---------------------------------------------------------------- reports


def _report(
    spark: SparkSession, root: str, report: str, out_dir: str | None, min_count: int = 5
) -> DataFrame:
    """One report; in ``out_dir`` it replaces the one written there before."""
    t = TableSet(spark, root)
    dest = out_dir or scratch_path(spark, f"{report}_report")
    return reports.report_job(
        report, t.ratings, t.movies, t.users, t.occupations, dest, min_count
    )


def movie_report_job(
    spark: SparkSession, root: str, min_count: int = 5, out_dir: str | None = None
) -> DataFrame:
    return _report(spark, root, "movie", out_dir, min_count)


def genre_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, root, "genre", out_dir).select("rank", "line")


def gender_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, root, "gender", out_dir).select("rank", "line")


def age_group_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, root, "age_group", out_dir).select("rank", "line")


def occupation_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, root, "occupation", out_dir).select("rank", "line")


def yearly_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, root, "yearly", out_dir).select("rank", "line")


def all_reports_job(
    spark: SparkSession, root: str, out_dir: str | None = None, min_count: int = 5
) -> DataFrame:
    t = TableSet(spark, root)
    return reports.all_reports_job(
        t.ratings,
        t.movies,
        t.users,
        t.occupations,
        out_dir or scratch_path(spark, "all_reports"),
        min_count,
    )


def text_file_reports(
    spark: SparkSession,
    ratings: str | list[str],
    movies: str,
    users: str,
    occupations: str,
    out_dir: str,
    min_count: int = 5,
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """The six reports straight from delivered text files, given by path."""
    return reports.all_reports_job(
        text.scan_ratings(spark, ratings),
        text.scan_movies(spark, movies),
        text.scan_users(spark, users),
        text.scan_occupations(spark, occupations),
        out_dir,
        min_count,
        headers=headers,
    )


def drop_load_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    raw = TableSet(spark, root).raw_lines
    return deliveries.drop_load_job(raw, out_dir or scratch_path(spark, "drop_load"))


def drop_reports_job(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    raw = TableSet(spark, root).raw_lines
    if folder is None:
        # The first delivery folder by name (one aggregate value).
        folder = raw.select(F.min(folder_name("file"))).first()[0]
    return deliveries.drop_reports_job(
        raw, folder, out_dir or scratch_path(spark, "drop_reports"), strict
    )


def delivery_update_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    return delivery_store.delivery_update_job(
        t.raw_lines, t.ratings, t.movies, t.users, t.occupations, out_dir or scratch_path(spark, "delivery_update")
    )


# ---------------------------------------------------------------- approximate


def approx_distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_raters_per_movie(TableSet(spark, root).ratings)


def approx_median_rating_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_median_rating_per_movie(TableSet(spark, root).ratings)


def approx_heavy_hitter_movies(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return approximate.approx_heavy_hitter_movies(TableSet(spark, root).ratings, share)


def approx_rating_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return approximate.rating_quantiles_by_genre(t.ratings, t.movies)


def sampled_yearly_stats(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    ratings = approximate.with_row_place(TableSet(spark, root).ratings)
    return approximate.sampled_yearly_stats(ratings, fraction, seed)


# ---------------------------------------------------------------- maintained tables


def ingest_rating_shards(
    spark: SparkSession, root: str, store_dir: str | None = None, shards_per_batch: int | None = None
) -> DataFrame:
    return stateful.ingest_rating_shards(
        TableSet(spark, root).ratings,
        store_dir or scratch_path(spark, "rating_store"),
        shards_per_batch,
    )


def movie_stats_merge(
    spark: SparkSession, root: str, table_dir: str | None = None, shards_per_batch: int | None = None
) -> DataFrame:
    return stateful.movie_stats_merge(
        TableSet(spark, root).ratings,
        table_dir or scratch_path(spark, "movie_stats"),
        shards_per_batch,
    )


def user_dimension_upsert(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    return stateful.user_dimension_upsert(
        t.users, t.raw_lines, table_dir or scratch_path(spark, "users_dimension")
    )


def rating_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    return stateful.rating_validation_job(
        t.ratings, t.users, t.movies, out_dir or scratch_path(spark, "rating_validation")
    )


# ---------------------------------------------------------------- similarity and models


def movie_co_rating_pairs(spark: SparkSession, root: str, min_users: int = 20) -> DataFrame:
    return similarity.movie_co_rating_pairs(TableSet(spark, root).ratings, min_users)


def similar_movies_cosine(spark: SparkSession, root: str, k: int = 10, min_raters: int = 5) -> DataFrame:
    return similarity.similar_movies_cosine(TableSet(spark, root).ratings, k, min_raters)


def similar_movies_approx(spark: SparkSession, root: str, k: int = 10, min_raters: int = 5) -> DataFrame:
    return similarity.similar_movies_approx(TableSet(spark, root).ratings, k, min_raters)


def rating_bias_model(spark: SparkSession, root: str, lam: float = 10.0) -> DataFrame:
    return models.rating_bias_model(TableSet(spark, root).ratings, lam)


def rating_prediction_model(
    spark: SparkSession, root: str, cutoff_ts: int = 1704067200
) -> DataFrame:
    return models.rating_prediction_model(TableSet(spark, root).ratings, cutoff_ts)


def user_top_n_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    t = TableSet(spark, root)
    return recommend.user_top_n_recommendations(t.ratings, t.movies, n)


def user_taste_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    t = TableSet(spark, root)
    return models.user_taste_clusters(t.ratings, t.movies, k)


def movie_rating_spread(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return activity.movie_rating_spread(t.ratings, t.movies)


def user_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_rating_drift(TableSet(spark, root).ratings)


def recommendation_backtest_job(
    spark: SparkSession, root: str, cutoff_ts: int = 1704067200, k: int = 10
) -> DataFrame:
    t = TableSet(spark, root)
    return recommend.recommendation_backtest(t.ratings, t.movies, cutoff_ts, k)


def liked_movie_rules(spark: SparkSession, root: str, support: float = 0.05, confidence: float = 0.5) -> DataFrame:
    return liked_rules.liked_movie_rules(TableSet(spark, root).ratings, support=support, confidence=confidence)


# ---------------------------------------------------------------- catalogue, cube, release, monitoring


def rating_cube(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return cube.rating_cube(t.ratings, t.users, t.movies)


def catalogue_merge_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    return catalogue.catalogue_merge(t.ratings, t.movies, out_dir or scratch_path(spark, "catalogue_merge"))


def genre_co_occurrence(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return catalogue.genre_co_occurrence(t.ratings, t.movies)


def demographics_release_job(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    return release.demographics_release(
        t.users, t.occupations, t.ratings, out_dir or scratch_path(spark, "demographics_release"), k
    )


def shard_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.shard_delivery_lag(TableSet(spark, root).ratings)


def rating_shock_months(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.rating_shock_months(TableSet(spark, root).ratings)


# ---------------------------------------------------------------- raters


def yearly_recap_job(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return raters.yearly_recap(t.ratings, t.movies)


def balanced_means_job(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return raters.balanced_means(t.ratings, t.users, t.occupations)
