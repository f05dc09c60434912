"""Rater demographics and ratings for publication, such that no combination of attributes singles out a few."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN
from reelstats.operators.dimensions import latest_users
from reelstats.operators.ordering import global_rank
from reelstats.plans.dimensions import user_segments
from reelstats.session import materialize
from reelstats.sources.sinks import publish_parquet

#: Attributes in the order in which they are given up, the last one first.
ATTRIBUTES = ["gender", "age_group", "occupation", "zip_area"]
#: Stands for an attribute that was given up.
ANY = "*"


def released_combinations(combinations: DataFrame, k: int) -> DataFrame:
    """For each combination of ATTRIBUTES with its number of users (n): what is published of it, as `shown`.

    Combinations of at least k users are released whole. Those left are grouped by one attribute less,
    and so on; what is still left has no row. Works on combinations, of which there are few, not users.
    """
    rows = combinations.withColumn("shown", F.lit(None).cast("struct<" + ",".join(f"{a}:string" for a in ATTRIBUTES) + ">"))
    for used in range(len(ATTRIBUTES), -1, -1):
        open_ = F.col("shown").isNull()
        kept = [F.col(a) for a in ATTRIBUTES[:used]]
        together = F.sum("n").over(Window.partitionBy(open_, *kept))
        shown = F.struct(*[(F.col(a) if i < used else F.lit(ANY)).alias(a) for i, a in enumerate(ATTRIBUTES)])
        rows = rows.withColumn("together", together)
        rows = rows.withColumn("shown", F.when(open_ & (F.col("together") >= k), shown).otherwise(F.col("shown"))).drop("together")
    return rows.where("shown is not null").select(*ATTRIBUTES, "shown")


def demographics_release(
    users: DataFrame, occupations: DataFrame, ratings: DataFrame, out_dir: str, k: int = 5
) -> DataFrame:
    """(user_id, gender, age_group, occupation, zip_area) as published, for checking against real ids.

    Writes `users` and `ratings` under new ids: numbers in a random order that isn't kept. Users whom
    no group of k could hide are withheld, and so are their ratings and those of unlisted users.
    """
    area = F.regexp_extract(F.trim("zip_code"), r"\A[0-9]", 0)
    areas = latest_users(users, ["zip_code"]).select("user_id", F.when(area != "", area).alias("zip_area"))
    listed = user_segments(users, occupations).withColumnRenamed("gender_segment", "gender").join(areas, "user_id")
    listed = materialize(listed.select("user_id", *[F.coalesce(a, F.lit(UNKNOWN)).alias(a) for a in ATTRIBUTES]), "listed-users")
    combinations = listed.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    released = listed.join(released_combinations(combinations, k), ATTRIBUTES).select("user_id", "shown.*")
    numbered = global_rank(released.withColumn("draw", F.rand()), [F.asc("draw"), F.asc("user_id")], "new_id").drop("draw")
    numbered = materialize(numbered, "released-users")
    base = out_dir.rstrip("/")
    publish_parquet(numbered.select(F.col("new_id").alias("user_id"), *ATTRIBUTES), f"{base}/users")
    rated = ratings.join(numbered.select("user_id", "new_id"), "user_id")
    publish_parquet(rated.select(F.col("new_id").alias("user_id"), "movie_id", "rating", "ts"), f"{base}/ratings")
    return numbered.select("user_id", *ATTRIBUTES)
