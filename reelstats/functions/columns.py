"""Column expressions shared by the queries.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors and
never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bins: (exclusive upper bound, report label, column prefix). A rater falls
# in the first bin whose bound exceeds the age; 55 and above is the last bin.
AGE_BINS = [
    (18, "Under 18", "under_18"),
    (25, "18-24", "age_18_24"),
    (35, "25-34", "age_25_34"),
    (45, "35-44", "age_35_44"),
    (55, "45-54", "age_45_54"),
    (None, "55+", "age_55_plus"),
]
AGE_LABELS = [label for _, label, _ in AGE_BINS]
AGE_PREFIXES = [prefix for _, _, prefix in AGE_BINS]

# The two gender segments the reports show; other values are hidden.
SHOWN_GENDERS = ["F", "M"]

# Label used when a rating cannot be resolved to a dimension row.
UNKNOWN = "Unknown"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: str | Column, labels: list[str] | None = None) -> Column:
    """Bin an age in years; NULL stays NULL (it is never put in the last bin)."""
    age = _col(age)
    labels = labels or AGE_LABELS
    expr = None
    for (bound, _, _), label in zip(AGE_BINS, labels):
        cond = age < bound if bound is not None else age >= AGE_BINS[-2][0]
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def gender_segment(gender: str | Column) -> Column:
    """'F' or 'M' when the stored gender is exactly that, else NULL (case-sensitive)."""
    g = _col(gender)
    return F.when(g.isin(*SHOWN_GENDERS), g)


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of Unix seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ts) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts: str | Column) -> Column:
    """UTC calendar year of Unix seconds; correct for negative times too."""
    return F.year(utc_date(ts))


def utc_month(ts: str | Column) -> Column:
    return F.month(utc_date(ts))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of Unix seconds, as a DATE."""
    return F.trunc(utc_date(ts), "month")


def split_genres(genres: str | Column) -> Column:
    """Split a pipe-separated genre string; NULL reads as empty and gives ['']."""
    return F.split(F.coalesce(_col(genres), F.lit("")), r"\|", -1)


def format_mean(x: str | Column) -> Column:
    """Two decimals, rounding the exact double half to even, no separators.

    ``format_number`` with a decimal pattern rounds the exact binary value
    half-even (3.625 -> 3.62, 2.675 -> 2.67); ``round`` does not.
    """
    return F.call_function("format_number", _col(x), F.lit("0.00"))


def format_cell(avg: str | Column, n: str | Column) -> Column:
    """A cross-tab cell: 'mean(count)', or 'N/A' when the segment is empty."""
    n = _col(n)
    return F.when(
        n > 0, F.concat(format_mean(avg), F.lit("("), n.cast("string"), F.lit(")"))
    ).otherwise(F.lit("N/A"))


def labelled(label: str, value: Column) -> Column:
    """'Label: value', with NULL printed as empty text."""
    return F.concat(F.lit(f"{label}: "), F.coalesce(value.cast("string"), F.lit("")))


def render_line(pairs: list[tuple[str, Column]]) -> Column:
    """Join 'Label: value' pairs with a comma and a space."""
    return F.concat_ws(", ", *[labelled(label, value) for label, value in pairs])
