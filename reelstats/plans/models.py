"""Rating models: regularised biases, held-out prediction, taste clusters.

The bias model minimises

    sum over rows (r - mu - b_u - b_i)^2 + lambda * (sum b_u^2 + sum b_i^2)

For given mu and movie biases, the best bias of each user has a closed form. It
is put into the equations of the others, which leaves a smaller system that
conjugate gradients solve in about half the steps. Ratings are first reduced to
one row per (user, movie) with their sum and count; each step joins that table
with the movies' values, then with the users'. Biases live in DataFrames, never
on the driver; each step is written to the session's shared checkpoint folder,
which cuts the lineage so iteration cost stays flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.aggregates import counted, spread
from reelstats.operators.ordering import global_rank
from reelstats.plans.quality import latest_rating_per_user_movie
from reelstats.session import materialize


def _pair_totals(rows: DataFrame) -> DataFrame:
    """Sum and number of ratings per (user_id, movie_id); a user's rows lie together."""
    return spread(rows, "user_id").groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")
    )


def _answers(pairs: DataFrame, movies: DataFrame, mu: float, lam: float, column: str) -> DataFrame:
    """(user_id, w): what the users' biases lose when mu and the movies' ``column`` are added."""
    values = movies.select("movie_id", F.col(column).alias("_p"))
    total = F.sum(F.col("n") * (F.col("_p") + mu))
    return pairs.join(values, on="movie_id").groupBy("user_id").agg((total / (F.sum("n") + lam)).alias("w"))


def _movie_sums(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """(movie_id, t): the users' ``w`` summed over each movie's ratings."""
    return pairs.join(users, on="user_id").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("w")).alias("t"))


def fit_biases(
    rows: DataFrame, lam: float = 10.0, tol: float = 1e-5, max_iter: int = 300
) -> tuple[float, DataFrame, DataFrame]:
    """Fit mu, (user_id, b_u) and (movie_id, b_i) on rows with user_id, movie_id, rating.

    Solves the normal equations of mu and the movies, with the users' put in,
    by preconditioned conjugate gradients. The movies' values are a DataFrame;
    each iteration is one distributed matrix-vector product, written to the
    shared checkpoint folder so the plan never grows, plus aggregates of
    scalars. Stops when the residuals, each over the root of its number of
    ratings plus ``lam``, have a norm of at most ``tol``. Unlike a share of the
    sum of all ratings, that keeps each bias as exact in a large table as in a
    small one. Raises ``RuntimeError`` if ``max_iter`` steps don't get there.
    """
    pairs = materialize(_pair_totals(rows), "bias-pairs")
    users = pairs.groupBy("user_id").agg(F.sum("s").alias("c"), F.sum("n").alias("cnt"))
    users = materialize(users.withColumn("w", F.col("c") / (F.col("cnt") + lam)), "bias-users")
    movies = pairs.groupBy("movie_id").agg(F.sum("s").alias("c"), F.sum("n").alias("cnt"))
    # x = 0, so the residual is the right-hand side; z = r / d; p = z.
    residual = F.col("c") - F.col("t")
    movies = movies.join(_movie_sums(pairs, users.select("user_id", "w")), on="movie_id").select(
        "movie_id", "cnt", F.lit(0.0).alias("x"), residual.alias("r"), (residual / (F.col("cnt") + lam)).alias("p")
    )
    movies = materialize(movies, "bias-movies")
    d = F.col("cnt") + lam
    r_mu, d_mu = users.agg(lam * F.sum("w"), lam * F.sum(F.col("cnt") / d)).first()
    mu, d_mu = 0.0, d_mu or 1.0
    p_mu = r_mu / d_mu
    rz = movies.agg(F.sum(F.col("r") * F.col("r") / d)).first()[0] + r_mu * p_mu
    for _ in range(max_iter):
        if rz <= tol**2:
            break
        answers = materialize(_answers(pairs, movies, p_mu, lam, "p"), "bias-answers")
        ap = F.col("cnt") * (F.col("p") + p_mu) + lam * F.col("p") - F.col("t")
        step = materialize(movies.join(_movie_sums(pairs, answers), on="movie_id").withColumn("ap", ap).drop("t"), "bias-step")
        ap_mu = lam * answers.agg(F.sum("w")).first()[0]
        alpha = rz / (step.agg(F.sum(F.col("p") * F.col("ap"))).first()[0] + p_mu * ap_mu)
        r_next = F.col("r") - F.lit(alpha) * F.col("ap")
        mu, r_mu = mu + alpha * p_mu, r_mu - alpha * ap_mu
        rz_next = step.agg(F.sum(r_next * r_next / d)).first()[0] + r_mu**2 / d_mu
        beta, rz = rz_next / rz, rz_next
        p_mu = r_mu / d_mu + beta * p_mu
        movies = step.select(
            "movie_id", "cnt",
            (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
            r_next.alias("r"),
            (r_next / d + F.lit(beta) * F.col("p")).alias("p"),
        )
    else:
        raise RuntimeError(f"biases did not converge in {max_iter} steps")
    b_movie = materialize(movies.select("movie_id", F.col("x").alias("b_i")), "bias-solution")
    taken = _answers(pairs, b_movie, mu, lam, "b_i").withColumnRenamed("w", "taken")
    b_user = users.join(taken, on="user_id").select("user_id", (F.col("w") - F.col("taken")).alias("b_u"))
    return mu, materialize(b_user, "bias-solution"), b_movie


def rating_bias_model(ratings: DataFrame, lam: float = 10.0) -> DataFrame:
    """Rows (kind, id, value): 'global' 0 -> mu, 'user' -> b_u, 'movie' -> b_i."""
    mu, b_user, b_movie = fit_biases(counted(ratings).select("user_id", "movie_id", "rating"), lam)
    spark = ratings.sparkSession
    glob = spark.range(1).select(F.lit("global").alias("kind"), F.lit(0).cast("bigint").alias("id"), F.lit(mu).alias("value"))
    users = b_user.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("b_u").alias("value"))
    movies = b_movie.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), F.col("b_i").alias("value"))
    return glob.unionByName(users).unionByName(movies)


def rating_prediction_model(
    ratings: DataFrame, cutoff_ts: int = 1704067200, lam: float = 10.0
) -> DataFrame:
    """Predict held-out ratings given at or after ``cutoff_ts`` from the bias model of earlier ones.

    Train: per (user, movie), the latest row before the cutoff. Test: per
    pair, the latest row at or after it, when both the user and the movie
    occur in training. Predictions are clipped to the score scale.
    """
    rows = counted(ratings).where(F.col("ts").isNotNull())
    # Counted before it is dealt out, so it is written first.
    train = materialize(latest_rating_per_user_movie(rows.where(F.col("ts") < cutoff_ts)), "training-pairs")
    test = latest_rating_per_user_movie(rows.where(F.col("ts") >= cutoff_ts))
    mu, b_user, b_movie = fit_biases(train, lam)
    scored = test.join(b_user, on="user_id").join(b_movie, on="movie_id")
    predicted = F.least(F.greatest(F.lit(mu) + F.col("b_u") + F.col("b_i"), F.lit(0.5)), F.lit(5.0))
    return scored.select("user_id", "movie_id", F.col("rating").alias("actual"), predicted.alias("predicted"))


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, genre, avg_rating): a rater's mean rating per genre of the current catalogue."""
    from reelstats.operators.dimensions import movie_genres

    per_pair = counted(ratings).groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")
    )
    genres = movie_genres(movies).select("movie_id", "genre")
    return (
        per_pair.join(genres, on="movie_id")
        .groupBy("user_id", "genre")
        .agg((F.sum("s") / F.sum("n")).alias("avg_rating"))
    )


def user_taste_clusters(
    ratings: DataFrame, movies: DataFrame, k: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster raters by their mean rating per genre (KMeans on a per-user vector).

    A user's vector has one entry per genre: their mean rating in it minus
    their overall mean (0 where they have no rating), so clusters reflect
    relative taste rather than leniency. Genres are numbered with a
    distributed rank (names that differ only in case stay distinct), and each
    user's entries are gathered into a map of at most one entry per genre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # Numbering the genres, fitting and assigning all read these; the ratings are read once for each.
    profile = materialize(user_genre_profile(ratings, movies), "genre-profile")
    overall = materialize(counted(ratings).groupBy("user_id").agg(F.avg("rating").alias("_mean")), "user-means")
    genres = global_rank(profile.select("genre").distinct(), [F.asc("genre")], "_g")
    n_genres = genres.agg(F.max("_g")).first()[0]  # one number: the genre count
    entries = profile.join(genres, on="genre").join(overall, on="user_id").select(
        "user_id", (F.col("_g") - 1).cast("int").alias("_g"), (F.col("avg_rating") - F.col("_mean")).alias("_v")
    )
    per_user = entries.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_g", "_v"))).alias("_m")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(int(n_genres) - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0))
    )
    features = per_user.select("user_id", array_to_vector(dense).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("user_id", F.col("cluster").cast("int").alias("cluster"))
