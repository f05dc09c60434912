"""Rules of the kind 'raters who like these movies also like that one'.

Sets of movies that enough raters like are found level by level: a pair can only be one if both of its
movies are, a triple only if all three of its pairs are. So each level counts few candidates, and the
number of movies that take part depends on the least support, not on the size of the catalogue.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.gram import pair_gram
from reelstats.plans.quality import latest_rating_per_user_movie
from reelstats.session import materialize


def frequent_sets(likes: DataFrame, least: float) -> list[DataFrame]:
    """Sets of one, two and three movies liked by at least `least` users each.

    `likes` has distinct (user_id, movie_id). The frames hold the movies in ascending order, as a, then
    b and c, and the number of users.
    """
    enough = F.col("users") >= least
    count = F.count(F.lit(1)).alias("users")
    one = likes.groupBy(F.col("movie_id").alias("a")).agg(count).where(enough)
    likes = materialize(likes.join(one, F.col("movie_id") == F.col("a"), "left_semi"), "frequent-likes")
    if likes.isEmpty():
        return [one]
    # Few movies have very many likes each: small groups bound a task's memory, and few pairs are to be summed.
    items = likes.select("user_id", F.col("movie_id").alias("item_id"))
    pairs = pair_gram(items, rows_per_group=500_000, min_common=ceil(least))
    two = materialize(pairs.selectExpr("item_a a", "item_b b", "common users").where(enough), "frequent-pairs")
    # A pair grows by a third movie that is frequent with both of its own.
    pair = lambda x, y: two.selectExpr(f"a {x}", f"b {y}")
    triples = pair("a", "b").join(pair("a", "c"), "a").where("b < c").join(pair("b", "c"), ["b", "c"])
    liked = lambda x: likes.select("user_id", F.col("movie_id").alias(x))
    both = liked("a").join(pair("a", "b").join(triples, ["a", "b"], "left_semi"), "a").join(liked("b"), ["user_id", "b"])
    three = both.join(triples, ["a", "b"]).join(liked("c"), ["user_id", "c"]).groupBy("a", "b", "c").agg(count)
    return [one, two, three.where(enough)]


def liked_movie_rules(
    ratings: DataFrame, liked: float = 4.0, support: float = 0.05, confidence: float = 0.5
) -> DataFrame:
    """(if_movies, then_movie, users, confidence, lift) of all rules with one or two movies before the arrow.

    A user likes a movie if their latest rating of it is at least `liked`. `support` is the least share
    of the users with any like who must like all movies of a rule; `confidence` the least share, of
    those who like `if_movies`, who like `then_movie`, too. All limits are inclusive.
    """
    likes = latest_rating_per_user_movie(ratings).where(F.col("rating") >= liked).select("user_id", "movie_id")
    likes = materialize(likes, "likes")
    everyone = likes.select("user_id").distinct().count()
    least = max(1, ceil(round(support * everyone, 6)))
    sets = [materialize(s, "frequent-sets") for s in frequent_sets(likes, least)]
    one = sets[0]
    rules = []
    for size, found in enumerate(sets[1:], start=2):
        names = ["a", "b", "c"][:size]
        for then in names:
            before = [n for n in names if n != then]
            rules.append(found.select(F.array(*before).alias("if_movies"), F.col(then).alias("then_movie"), "users"))
    if not rules:
        return one.selectExpr("array(a) if_movies", "a then_movie", "users", "1D confidence", "1D lift").limit(0)
    counts = [s.select(F.array(*[c for c in ("a", "b") if c in s.columns]).alias("if_movies"), F.col("users").alias("n_if")) for s in sets[:2]]
    share = F.col("users") / F.col("n_if")
    return (
        reduce(DataFrame.unionByName, rules)
        .join(reduce(DataFrame.unionByName, counts), "if_movies")
        .join(one.select(F.col("a").alias("then_movie"), F.col("users").alias("n_then")), "then_movie")
        .where(share >= confidence)
        .select("if_movies", "then_movie", "users", share.alias("confidence"), (share / (F.col("n_then") / everyone)).alias("lift"))
    )


LIKED_MOVIE_RULES_SQL = """
WITH t AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating FROM ratings
           WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
l AS (SELECT user_id, movie_id FROM t WHERE rating >= 4.0),
n AS (SELECT count(DISTINCT user_id) AS n FROM l),
one AS (SELECT [movie_id] AS s, count(*) AS users FROM l GROUP BY ALL HAVING users >= 0.05 * (SELECT n FROM n)),
f AS (SELECT * FROM l WHERE [movie_id] IN (SELECT s FROM one)),
two AS (SELECT [a.movie_id, b.movie_id] AS s, count(*) AS users FROM f a JOIN f b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        GROUP BY ALL HAVING users >= 0.05 * (SELECT n FROM n)),
three AS (SELECT [a.movie_id, b.movie_id, c.movie_id] AS s, count(*) AS users
          FROM f a JOIN f b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
          JOIN f c ON c.user_id = b.user_id AND b.movie_id < c.movie_id
          WHERE [a.movie_id, b.movie_id] IN (SELECT s FROM two)
          GROUP BY ALL HAVING users >= 0.05 * (SELECT n FROM n)),
rules AS (SELECT list_filter(s, lambda x: x <> then_movie) AS if_movies, then_movie, users
          FROM (SELECT s, unnest(s) AS then_movie, users FROM (FROM two UNION ALL FROM three)))
SELECT r.if_movies, r.then_movie, r.users, r.users / i.users AS confidence,
       r.users / i.users / (t.users / (SELECT n FROM n)) AS lift
FROM rules r JOIN (FROM one UNION ALL FROM two) i ON i.s = r.if_movies JOIN one t ON t.s = [r.then_movie]
WHERE r.users / i.users >= 0.5
"""
