"""Retention: the share of users who load the app in the period right after
a period in which they registered.

Definitions shared by every variant:

* a user is a non-null ``initiator_id``;
* ``total`` = distinct users in either table, whatever their time (users who
  never registered count too);
* ``target`` = distinct users with some registration ``r`` and some load
  ``a``, both with non-null time, where ``a`` falls in the period after ``r``'s;
* ``metric_pct`` = 100 * target / total, half-up to 2 places in exact
  decimal arithmetic, as a double; null when total is 0.

Periods: ``week`` (Monday-start UTC calendar weeks), ``month``, ``year`` and
``week_label`` (the legacy year-and-ISO-week text keys).

Plan: the metric needs one flag per user, not the matching pairs. Rows are
keyed by (user, period, key), where a registration's key is the period after
it and a load's key is its own period; a first aggregation marks keys seen on
both sides, a second folds them per user, and a global count finishes. Both
aggregations combine map-side before shuffling, so a very active user costs
one row per period per task, and every expression stays in generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.metrics import pct_half_up
from eventlens.functions.periods import utc_date, week_label_code, week_start

ALL_PERIODS = ("week", "week_label", "month", "year")


def check_retention_period(period: str) -> str:
    if period not in ALL_PERIODS:
        raise ValueError(f"period must be one of {ALL_PERIODS}, got {period!r}")
    return period


def period_key(period: str, d: Column, registration: bool) -> Column:
    """Integer key of the period holding DATE ``d``, or of the next one for a registration.

    Calendar keys are days since the epoch of the period's first day (years
    use the year number); label keys are year * 100 + ISO week.
    """
    check_retention_period(period)
    if period == "week":
        start = week_start(d)
        return F.unix_date(F.date_add(start, 7) if registration else start)
    if period == "month":
        start = F.trunc(d, "month")
        return F.unix_date(F.add_months(start, 1) if registration else start)
    if period == "year":
        return F.year(d) + F.lit(1 if registration else 0)
    return week_label_code(F.date_add(d, 7) if registration else d)


def _keyed(registered: DataFrame, app_loaded: DataFrame, periods) -> DataFrame:
    """(initiator_id, period, key, is_reg) for every row with a non-null user."""

    def side(df: DataFrame, registration: bool) -> DataFrame:
        d = utc_date("time")
        keys = F.array(*[F.struct(F.lit(p).alias("period"), period_key(p, d, registration).alias("key")) for p in periods])
        no_time = F.array(F.struct(F.lit(None).cast("string").alias("period"), F.lit(None).cast("int").alias("key")))
        return df.where(F.col("initiator_id").isNotNull()).select(
            "initiator_id",
            F.lit(registration).alias("is_reg"),
            F.inline(F.when(F.col("time").isNotNull(), keys).otherwise(no_time)),
        )

    return side(registered, True).unionByName(side(app_loaded, False))


def retention_flags(registered: DataFrame, app_loaded: DataFrame, periods=ALL_PERIODS) -> DataFrame:
    """One row per user of either table with a boolean retained flag per period."""
    periods = [check_retention_period(p) for p in periods]
    keyed = _keyed(registered, app_loaded, periods)
    per_key = keyed.groupBy("initiator_id", "period", "key").agg(
        F.bool_or("is_reg").alias("r"),
        F.bool_or(~F.col("is_reg")).alias("l"),
    )
    hit = F.col("r") & F.col("l") & F.col("key").isNotNull()
    return per_key.groupBy("initiator_id").agg(
        *[F.coalesce(F.bool_or(F.when(F.col("period") == p, hit)), F.lit(False)).alias(p) for p in periods]
    )


def retention_counts(registered: DataFrame, app_loaded: DataFrame, periods=ALL_PERIODS) -> DataFrame:
    """One row per period: period, target, total, metric_pct."""
    periods = [check_retention_period(p) for p in periods]
    flags = retention_flags(registered, app_loaded, periods)
    totals = flags.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(p)).alias(f"t_{p}") for p in periods],
    )
    rows = F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"t_{p}").alias("target")) for p in periods])
    return totals.select("total", F.inline(rows)).select(
        "period",
        "target",
        "total",
        pct_half_up("target", "total").alias("metric_pct"),
    )


def retention_weekly_history(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """The weekly metric as of the end of each calendar week, from the first to the last with a timed event.

    A user enters ``total`` in the week of their first event and ``target`` in the
    first week with a load right after a registration's week; both then stay.
    Users are counted by these weeks once, and the few sums are accumulated.
    """
    timed = _keyed(registered, app_loaded, ["week"]).where(F.col("key").isNotNull())
    own_week = F.col("key") - F.when(F.col("is_reg"), 7).otherwise(0)
    per_key = timed.groupBy("initiator_id", "key").agg(
        F.bool_or("is_reg").alias("r"), F.bool_or(~F.col("is_reg")).alias("l"), F.min(own_week).alias("since"), F.max(own_week).alias("until")
    )
    users = per_key.groupBy("initiator_id").agg(
        F.min("since").alias("since"), F.max("until").alias("until"), F.min(F.when(F.col("r") & F.col("l"), F.col("key"))).alias("hit")
    )
    steps = F.array(F.struct(F.col("since").alias("week"), F.lit(1).alias("t"), F.lit(0).alias("h")), F.struct(F.col("hit").alias("week"), F.lit(0).alias("t"), F.lit(1).alias("h")), F.struct(F.col("until").alias("week"), F.lit(0).alias("t"), F.lit(0).alias("h")))
    gains = users.select(F.inline(steps)).where("week is not null").groupBy("week").agg(F.sum("t").alias("t"), F.sum("h").alias("h"))
    ends = gains.agg(F.min("week").alias("a"), F.max("week").alias("b")).where("a is not null")
    weeks = ends.select(F.explode(F.sequence("a", "b", F.lit(7))).alias("week")).join(gains, "week", "left").na.fill(0)
    so_far = Window.orderBy("week")  # one row a week
    return weeks.select(
        F.date_from_unix_date("week").alias("week_start"), F.sum("h").over(so_far).alias("target"), F.sum("t").over(so_far).alias("total")
    ).withColumn("metric_pct", pct_half_up("target", "total"))


def retention(registered: DataFrame, app_loaded: DataFrame, period: str = "week", keys: str = "calendar") -> DataFrame:
    """Retention for one period: a row of period, target, total, metric_pct.

    ``period`` is week, month or year; ``keys="label"`` uses the legacy
    year-and-ISO-week keys (period reported as ``week_label``).
    """
    if period not in ("week", "month", "year"):
        raise ValueError(f"period must be week, month or year, got {period!r}")
    if keys not in ("calendar", "label"):
        raise ValueError(f"keys must be 'calendar' or 'label', got {keys!r}")
    name = period
    if keys == "label":
        if period != "week":
            raise ValueError("label keys are only defined for weeks")
        name = "week_label"
    return retention_counts(registered, app_loaded, [name])


def next_week_matches(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Each (load, registration) pair of a user where the load falls in the
    calendar week after the registration's week; many-to-many by design.

    The equi-join on (user, week) keeps each user's rows spread over their
    weeks; adaptive execution splits any remaining skewed join partition.
    """
    regs = registered.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull()).select(
        "initiator_id",
        F.col("time").alias("registered_at"),
        F.date_add(week_start(utc_date("time")), 7).alias("week_start"),
        "channel",
    )
    loads = app_loaded.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull()).select(
        "initiator_id",
        F.col("time").alias("loaded_at"),
        week_start(utc_date("time")).alias("week_start"),
        "device_type",
    )
    return loads.join(regs, ["initiator_id", "week_start"], "inner").select(
        "initiator_id", "registered_at", "loaded_at", "week_start", "device_type", "channel"
    )


def count_distinct_users(df: DataFrame, column: str = "initiator_id") -> DataFrame:
    """One row: the exact number of distinct non-null ids (0 on empty input)."""
    return df.agg(F.count_distinct(F.col(column)).alias("users"))


def user_counts(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """registered_users, loading_users, both_users, all_users in one row."""
    regs = registered.where(F.col("initiator_id").isNotNull()).select("initiator_id", F.lit(True).alias("r"), F.lit(False).alias("l"))
    loads = app_loaded.where(F.col("initiator_id").isNotNull()).select("initiator_id", F.lit(False).alias("r"), F.lit(True).alias("l"))
    per_user = regs.unionByName(loads).groupBy("initiator_id").agg(F.bool_or("r").alias("r"), F.bool_or("l").alias("l"))
    return per_user.agg(
        F.count_if("r").alias("registered_users"),
        F.count_if("l").alias("loading_users"),
        F.count_if(F.col("r") & F.col("l")).alias("both_users"),
        F.count(F.lit(1)).alias("all_users"),
    )


def week_key_discrepancies(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Users whose calendar-week and label-week retention flags differ."""
    flags = retention_flags(registered, app_loaded, ["week", "week_label"])
    return flags.where(F.col("week") != F.col("week_label")).select(
        "initiator_id",
        F.col("week").alias("calendar_retained"),
        F.col("week_label").alias("label_retained"),
    )


def load_window_for_registrations(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """Load dates that can match registrations dated start..end (next calendar week)."""
    first = start - dt.timedelta(days=start.weekday()) + dt.timedelta(days=7)
    last = end - dt.timedelta(days=end.weekday()) + dt.timedelta(days=13)
    return first, last


def retention_weekly_date_range(registered: DataFrame, app_loaded: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Next-calendar-week retention of users who registered between start and end.

    Registrations are filtered on their date partition and loads on the dates
    that can match, so only those partitions are read.
    """
    if start > end:
        raise ValueError("start must not be after end")
    lo, hi = load_window_for_registrations(start, end)
    regs = registered.where(F.col("date").between(F.lit(start), F.lit(end)))
    # Loads are matched by time; their date partition only prunes the scan. The
    # null-date partition is kept in case a load has a time but no date.
    loads = app_loaded.where(F.col("date").between(F.lit(lo), F.lit(hi)) | F.col("date").isNull())
    reg_side = regs.where(F.col("initiator_id").isNotNull()).select(
        "initiator_id",
        F.lit(True).alias("is_reg"),
        F.when(F.col("time").isNotNull(), period_key("week", utc_date("time"), True)).alias("key"),
    )
    load_side = loads.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull()).select(
        "initiator_id", F.lit(False).alias("is_reg"), period_key("week", utc_date("time"), False).alias("key")
    )
    per_key = reg_side.unionByName(load_side).groupBy("initiator_id", "key").agg(
        F.bool_or("is_reg").alias("r"), F.bool_or(~F.col("is_reg")).alias("l")
    )
    per_user = per_key.groupBy("initiator_id").agg(
        F.bool_or("r").alias("in_range"),
        F.coalesce(F.bool_or(F.col("r") & F.col("l") & F.col("key").isNotNull()), F.lit(False)).alias("hit"),
    ).where("in_range")
    counts = per_user.agg(F.count(F.lit(1)).alias("total"), F.count_if("hit").alias("target"))
    return counts.select(
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        "target",
        "total",
        pct_half_up("target", "total").alias("metric_pct"),
    )
