"""Weekly totals copy counts to their windows without moving the copies twice."""

import datetime

from reelstats.sources.tables import RATINGS_SCHEMA
from reelstats.streaming import jobs as S


def test_weekly_counts_are_moved_once_before_they_are_copied(spark):
    at = datetime.datetime(2000, 1, 1)
    rows = spark.createDataFrame([(u, 1, 3.0, 950_000_000 + u, "a", at) for u in range(5)], RATINGS_SCHEMA)
    totals = S.weekly_movie_totals(rows)
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1
    windows = totals.groupBy("window_start_s", "movie_id").sum("rating_count").collect()
    assert len(windows) == 7 and {r[2] for r in windows} == {5}
