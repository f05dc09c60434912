"""Column-level building blocks: binning, UTC calendar parts, formatting."""

from reelstats.functions.columns import (
    AGE_BINS,
    AGE_LABELS,
    AGE_PREFIXES,
    SHOWN_GENDERS,
    UNKNOWN,
    age_group,
    format_cell,
    format_mean,
    gender_segment,
    labelled,
    render_line,
    split_genres,
    utc_date,
    utc_month,
    utc_month_start,
    utc_year,
)

__all__ = [
    "AGE_BINS",
    "AGE_LABELS",
    "AGE_PREFIXES",
    "SHOWN_GENDERS",
    "UNKNOWN",
    "age_group",
    "format_cell",
    "format_mean",
    "gender_segment",
    "labelled",
    "render_line",
    "split_genres",
    "utc_date",
    "utc_month",
    "utc_month_start",
    "utc_year",
]
