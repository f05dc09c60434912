"""Watching what is delivered: late shards, sudden changes of a movie's ratings, changed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import utc_month_start
from reelstats.operators.aggregates import counted

_DAY = 86_400_000_000  # microseconds


def shard_delivery_lag(ratings: DataFrame, percents: tuple[int, int] = (50, 95)) -> DataFrame:
    """(shard, timed_rows, median_days, p95_days): days between rating and loading, exact lags that occur.

    The p-th percentile is the least lag that at least p percent of a shard's lags don't exceed. Rows
    are counted by lag first; whole days are summed up to find the one that holds the percentile, and
    only the lags of that day, at most one for each second, are looked at in order. So no shard is
    ever sorted, however large.
    """
    lag = F.unix_micros("loaded_at") - F.col("ts") * 1_000_000
    timed = ratings.where("ts is not null").select("shard", lag.alias("lag"))
    counts = timed.groupBy("shard", "lag").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("day", F.floor(F.col("lag") / _DAY))
    days = counts.groupBy("shard", "day").agg(F.sum("n").alias("n"))
    all_days = Window.partitionBy("shard")
    so_far = all_days.orderBy("day")
    days = days.select("shard", "day", F.sum("n").over(so_far).alias("upto"), F.col("n").alias("in_day"), F.sum("n").over(all_days).alias("total"))
    wanted = days.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    wanted = wanted.where("100 * upto >= percent * total and 100 * (upto - in_day) < percent * total")
    in_day = Window.partitionBy("shard", "day", "percent").orderBy("lag")
    found = counts.join(wanted, ["shard", "day"]).withColumn("reached", F.col("upto") - F.col("in_day") + F.sum("n").over(in_day))
    exact = found.where("100 * reached >= percent * total").groupBy("shard").agg(
        *[F.min(F.when(F.col("percent") == p, F.col("lag"))).alias(f"p{p}") for p in percents]
    )
    rows = ratings.groupBy("shard").agg(F.count("ts").alias("timed_rows"))
    in_days = [(F.col(f"p{p}") / 1e6 / 86400).alias(name) for p, name in zip(percents, ("median_days", "p95_days"), strict=True)]
    return rows.join(exact, "shard", "left").select("shard", "timed_rows", *in_days)


SHARD_DELIVERY_LAG_SQL = """
SELECT shard, count(ts) AS timed_rows,
       quantile_disc((epoch_us(loaded_at) - ts * 1000000) / 1e6 / 86400, 0.5) AS median_days,
       quantile_disc((epoch_us(loaded_at) - ts * 1000000) / 1e6 / 86400, 0.95) AS p95_days
FROM ratings GROUP BY shard
"""


def rating_shock_months(
    ratings: DataFrame, min_count: int = 5, min_prior: int = 30, limit: float = 3.0
) -> DataFrame:
    """Months whose mean rating of a movie is at least `limit` standard errors off its earlier mean.

    Monthly sums carry all that the running mean and deviation need, so each movie's history is a row
    a month. Later ratings never change an earlier month.
    """
    rows = counted(ratings).where("ts is not null")
    months = rows.groupBy("movie_id", utc_month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("q")
    )
    before = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    told = months.select("*", *[F.sum(c).over(before).alias(f"{c}0") for c in "nsq"]).where(
        (F.col("n") >= min_count) & (F.col("n0") >= min_prior)
    )
    # n * q - s * s is n squared times the variance; exact for scores in steps of a quarter.
    spread = F.sqrt(F.greatest(F.expr("n0 * q0 - s0 * s0"), F.lit(0.0))) / F.col("n0")
    z = (F.col("s") / F.col("n") - F.col("s0") / F.col("n0")) * F.sqrt("n") / F.col("spread")
    return (
        told.withColumn("spread", spread).where("spread > 0").withColumn("z", z).where(F.abs("z") >= limit)
        .selectExpr("movie_id", "month", "n rating_count", "s / n avg_rating", "n0 prior_count", "s0 / n0 prior_avg", "z")
    )


RATING_SHOCK_MONTHS_SQL = """
WITH r AS (SELECT movie_id, CAST(date_trunc('month', epoch_ms(ts * 1000)) AS DATE) AS month, rating
           FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT movie_id, month, count(*) AS n, avg(rating) AS a FROM r GROUP BY ALL HAVING n >= 5),
p AS (SELECT m.movie_id, m.month, m.n, m.a, count(*) AS n0, avg(r.rating) AS a0, stddev_pop(r.rating) AS s
      FROM m JOIN r ON r.movie_id = m.movie_id AND r.month < m.month GROUP BY ALL HAVING n0 >= 30)
SELECT movie_id, month, n AS rating_count, a AS avg_rating, n0 AS prior_count, a0 AS prior_avg, (a - a0) * sqrt(n) / s AS z
FROM p WHERE s > 0 AND abs((a - a0) * sqrt(n) / s) >= 3
"""


def report_changes(saved: DataFrame, new: DataFrame, notice: str) -> DataFrame:
    """Report lines (report, section, line) whose number of copies differs, with both numbers.

    Lines are compared exactly, wherever they stand. The notice that no movie qualifies is no line.
    """
    sides = []
    for side, body in ((0, saved), (1, new)):
        lines = body.where((F.col("section") != "best") | (F.col("line") != notice))
        sides.append(lines.select("report", "section", "line", F.lit(1 - side).alias("old"), F.lit(side).alias("new")))
    counts = sides[0].unionByName(sides[1]).groupBy("report", "section", "line").agg(
        F.sum("old").alias("saved_copies"), F.sum("new").alias("new_copies")
    )
    return counts.where("saved_copies != new_copies")
