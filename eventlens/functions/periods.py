"""Calendar periods and period keys.

Two families of keys exist:

* calendar keys - the first day of the UTC week (Monday), month or year; the
  next period is found by date arithmetic, so New Year needs no special case;
* label keys - the legacy text keys: calendar year, ``-``, unpadded
  ISO week (``2020-53``), or year, ``-``, unpadded month (``2020-12``), or the
  integer year. The week label pairs the calendar year with the ISO week, so
  days around New Year get the wrong key; they are kept so existing reports can be reproduced.

Every function works on the UTC date of an instant and never on the session
time zone, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

PERIODS = ("week", "month", "year")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_start(d) -> Column:
    """Monday of the week holding DATE ``d``."""
    return F.trunc(_col(d), "week")


def month_start(d) -> Column:
    """First day of the month holding DATE ``d``."""
    return F.trunc(_col(d), "month")


def year_start(d) -> Column:
    """First of January of the year holding DATE ``d``."""
    return F.trunc(_col(d), "year")


def period_start(d, period: str) -> Column:
    """First day of the calendar ``period`` (week, month or year) holding ``d``."""
    check_period(period)
    return F.trunc(_col(d), period)


def next_period_start(d, period: str) -> Column:
    """First day of the calendar period right after the one holding ``d``."""
    start = period_start(d, period)
    if period == "week":
        return F.date_add(start, 7)
    return F.add_months(start, 1 if period == "month" else 12)


def check_period(period: str) -> str:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    return period


def this_week_key(d) -> Column:
    """Legacy week label: calendar year, '-', unpadded ISO week (2020-12-31 -> '2020-53')."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.weekofyear(d).cast("string"))


def next_week_key(d) -> Column:
    """Week label seven days later (2020-12-31 -> '2021-1')."""
    return this_week_key(F.date_add(_col(d), 7))


def this_month_key(d) -> Column:
    """Year, '-', unpadded month (2020-12-31 -> '2020-12')."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.month(d).cast("string"))


def next_month_key(d) -> Column:
    """Month label one calendar month later (2020-12-31 -> '2021-1')."""
    return this_month_key(F.add_months(_col(d), 1))


def this_year_key(d) -> Column:
    """Integer calendar year."""
    return F.year(_col(d))


def next_year_key(d) -> Column:
    """Integer calendar year twelve months later."""
    return F.year(F.add_months(_col(d), 12))


def week_label_code(d) -> Column:
    """The week label as an integer, year * 100 + ISO week.

    Equal codes mean equal text labels, and integer keys hash and compare
    faster than strings in joins and aggregations.
    """
    d = _col(d)
    return F.year(d) * 100 + F.weekofyear(d)


def period_keys(period: str, label: bool = False):
    """(this, next) key builders over a DATE column for a named period.

    ``label=True`` gives the legacy text keys; otherwise calendar start dates.
    """
    check_period(period)
    if label:
        return {
            "week": (this_week_key, next_week_key),
            "month": (this_month_key, next_month_key),
            "year": (this_year_key, next_year_key),
        }[period]
    return (lambda d: period_start(d, period), lambda d: next_period_start(d, period))


def add_period_key(df, key_fn, time_col: str = "time", name: str = "join_key"):
    """Append ``name = key_fn(UTC date of time_col)`` as the last column."""
    return df.withColumn(name, key_fn(utc_date(time_col)))
