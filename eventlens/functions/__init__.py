"""Column expressions shared by the operators and jobs."""

from eventlens.functions.metrics import pct_half_up, retention_summary_text
from eventlens.functions.parsing import parse_lines
from eventlens.functions.periods import (
    month_start,
    next_month_key,
    next_week_key,
    next_year_key,
    this_month_key,
    this_week_key,
    this_year_key,
    utc_date,
    week_label_code,
    week_start,
)

__all__ = [
    "month_start",
    "next_month_key",
    "next_week_key",
    "next_year_key",
    "parse_lines",
    "pct_half_up",
    "retention_summary_text",
    "this_month_key",
    "this_week_key",
    "this_year_key",
    "utc_date",
    "week_label_code",
    "week_start",
]
