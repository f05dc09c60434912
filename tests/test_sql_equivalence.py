"""Dimension, segment, activity, ranking and quality jobs against their plain SQL."""

import pytest

from support import assert_same_rows, data_dir, duck
from reelstats import entrypoints as E
from reelstats.plans import activity, dimensions, quality, ranking, segments

CASES = [
    (E.latest_users, dimensions.LATEST_USERS_SQL),
    (E.latest_movies, dimensions.LATEST_MOVIES_SQL),
    (E.movie_genres_exploded, dimensions.MOVIE_GENRES_EXPLODED_SQL),
    (E.user_segments, dimensions.USER_SEGMENTS_SQL),
    (E.enriched_ratings, dimensions.ENRICHED_RATINGS_SQL),
    (E.movie_catalogue_conflicts, dimensions.MOVIE_CATALOGUE_CONFLICTS_SQL),
    (E.user_dimension_issues, dimensions.USER_DIMENSION_ISSUES_SQL),
    (E.unrated_movies, dimensions.UNRATED_MOVIES_SQL),
    (E.inactive_users, dimensions.INACTIVE_USERS_SQL),
    (E.unknown_key_ratings, dimensions.UNKNOWN_KEY_RATINGS_SQL),
    (E.movie_segment_long, segments.MOVIE_SEGMENT_LONG_SQL),
    (E.movie_segment_map, segments.MOVIE_SEGMENT_MAP_SQL),
    (E.movie_rating_by_gender_and_age, segments.MOVIE_RATING_BY_GENDER_AND_AGE_SQL),
    (E.gender_rating_gap, segments.GENDER_RATING_GAP_SQL),
    (E.genre_rating_by_year, segments.GENRE_RATING_BY_YEAR_SQL),
    (E.genre_rating_by_gender, segments.GENRE_RATING_BY_GENDER_SQL),
    (E.occupation_rating_by_genre, segments.OCCUPATION_RATING_BY_GENRE_SQL),
    (E.occupation_yearly_stats, segments.OCCUPATION_YEARLY_STATS_SQL),
    (E.occupation_age_group_matrix, segments.OCCUPATION_AGE_GROUP_MATRIX_SQL),
    (E.monthly_rating_stats, activity.MONTHLY_RATING_STATS_SQL),
    (E.movie_yearly_stats, activity.MOVIE_YEARLY_STATS_SQL),
    (E.movie_monthly_running_totals, activity.MOVIE_MONTHLY_RUNNING_TOTALS_SQL),
    (E.user_cohort_activity, activity.USER_COHORT_ACTIVITY_SQL),
    (E.user_rating_stats, activity.USER_RATING_STATS_SQL),
    (E.rating_value_histogram, activity.RATING_VALUE_HISTOGRAM_SQL),
    (E.distinct_raters_per_movie, activity.DISTINCT_RATERS_PER_MOVIE_SQL),
    (E.shard_audit, activity.SHARD_AUDIT_SQL),
    (E.user_rating_sessions, activity.USER_RATING_SESSIONS_SQL),
    (E.movie_rating_spread, activity.MOVIE_RATING_SPREAD_SQL),
    (E.user_rating_drift, activity.USER_RATING_DRIFT_SQL),
    (E.top_movies_min_count, ranking.TOP_MOVIES_MIN_COUNT_SQL),
    (E.top_movie_per_genre, ranking.TOP_MOVIE_PER_GENRE_SQL),
    (E.top_movies_per_year, ranking.TOP_MOVIES_PER_YEAR_SQL),
    (E.weighted_mean_ranking, ranking.WEIGHTED_MEAN_RANKING_SQL),
    (E.repeated_rating_rows, quality.REPEATED_RATING_ROWS_SQL),
    (E.rerated_pairs, quality.RERATED_PAIRS_SQL),
    (E.latest_rating_per_user_movie, quality.LATEST_RATING_PER_USER_MOVIE_SQL),
    (E.current_movie_stats, quality.CURRENT_MOVIE_STATS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_sql(spark, dataset, job, sql):
    root = data_dir(dataset)
    assert_same_rows(job(spark, root), duck(root), sql)
