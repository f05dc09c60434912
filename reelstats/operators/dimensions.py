"""Dimension operators: make a lookup unique, then resolve fact keys through it.

Dimension files may list a key more than once; the later line (larger
``line_no``) is the newer entry. ``latest_by_key`` keeps that line with a
``max_by`` aggregate, which Spark evaluates as a partial + final hash
aggregate (no sort, no row ever collected per key).

Joins are written as plain equi-joins. Spark picks broadcast or sort-merge
from table statistics, and adaptive execution re-plans a sort-merge join into
a broadcast join once the dimension side's real size is known, so no side is
broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN, split_genres


def latest_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_col: str = "line_no",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    The later line wins even when its values are NULL. Rows that tie on
    ``order_col`` must be copies of each other (true for file positions).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in cols]
    )


def lookup_with_default(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attrs: dict[str, Column] | Sequence[str],
    default: str = UNKNOWN,
) -> DataFrame:
    """Left join a unique-key dimension; a miss (or NULL attribute) becomes ``default``."""
    names = list(attrs) if not isinstance(attrs, dict) else list(attrs.keys())
    joined = fact.join(dim.select(key, *names), on=key, how="left")
    return joined.select(
        *[c for c in fact.columns],
        *[F.coalesce(F.col(n), F.lit(default)).alias(n) for n in names],
    )


def latest_movies(movies: DataFrame) -> DataFrame:
    """Current catalogue: one row per movie_id, genres split into ``genre_list``."""
    latest = latest_by_key(movies, "movie_id", columns=["title", "genres", "line_no"])
    return latest.select(
        "movie_id", "title", split_genres("genres").alias("genre_list"), "line_no"
    )


def explode_genres(df: DataFrame, genres: str = "genres") -> DataFrame:
    """One row per element of the split genre string, with its 1-based position."""
    keep = [c for c in df.columns if c != genres]
    return df.select(*keep, F.posexplode(split_genres(genres)).alias("genre_pos", "genre")).select(
        *keep, (F.col("genre_pos") + 1).cast("int").alias("genre_pos"), "genre"
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre_pos, genre): one row per element of the current genre list."""
    return explode_genres(latest_by_key(movies, "movie_id", columns=["genres"]))


USER_COLUMNS = ["gender", "age", "occupation_id", "zip_code", "line_no"]


def latest_users(users: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current users line per user_id, carrying only ``columns`` (all by default).

    Naming only the needed columns keeps the scan narrow: the packed struct
    of ``max_by`` is not pruned by the optimizer.
    """
    return latest_by_key(users, "user_id", columns=columns or USER_COLUMNS)


def latest_occupations(occupations: DataFrame) -> DataFrame:
    return latest_by_key(occupations, "occupation_id", columns=["occupation"])


def user_occupation(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """(user_id, occupation): the current name of each current user's occupation.

    A NULL or unlisted occupation id becomes 'Unknown'. The two hops are
    resolved on the dimensions first, so the fact table joins only once.
    """
    u = latest_users(users, ["occupation_id"])
    occ = latest_occupations(occupations)
    return u.join(occ, on="occupation_id", how="left").select(
        "user_id", F.coalesce("occupation", F.lit(UNKNOWN)).alias("occupation")
    )
