"""Cohort retention: users placed by their first registration, or split by
registration attributes, and when they come back.

Loads are always reduced to distinct (user, period) pairs before they meet
the user table, so a very active user adds at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.metrics import pct_half_up
from eventlens.functions.periods import month_start, utc_date, week_start
from eventlens.operators.activity import first_registration_times

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 24 * MS_PER_HOUR


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull())


def load_periods(app_loaded: DataFrame, period: str) -> DataFrame:
    """Distinct (initiator_id, start) of the calendar week or month of each timed load."""
    d = utc_date("time")
    start = week_start(d) if period == "week" else month_start(d)
    return _timed(app_loaded).select("initiator_id", start.alias("start")).distinct()


def _cohort_retention(registered: DataFrame, app_loaded: DataFrame, period: str) -> DataFrame:
    name = f"cohort_{period}"
    first = first_registration_times(registered)
    d = utc_date("first")
    cohort = week_start(d) if period == "week" else month_start(d)
    nxt = F.date_add(cohort, 7) if period == "week" else F.add_months(cohort, 1)
    users = first.select("initiator_id", cohort.alias(name), nxt.alias("start"))
    loads = load_periods(app_loaded, period).withColumn("hit", F.lit(True))
    flagged = users.join(loads, ["initiator_id", "start"], "left")
    counts = flagged.groupBy(name).agg(F.count(F.lit(1)).alias("users"), F.count_if(F.coalesce("hit", F.lit(False))).alias("retained"))
    return counts.select(name, "users", "retained", pct_half_up("retained", "users").alias("retention_pct"))


def cohort_retention_weekly(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Per first-registration week: users, those loading the next week, and the share."""
    return _cohort_retention(registered, app_loaded, "week")


def cohort_retention_monthly(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Per first-registration month: users, those loading the next month, and the share."""
    return _cohort_retention(registered, app_loaded, "month")


def retention_curve_weekly(registered: DataFrame, app_loaded: DataFrame, weeks: int = 12) -> DataFrame:
    """Per first-registration week and each of the next ``weeks`` weeks, the active share.

    Every (cohort, weeks_after) pair gets a row, with 0 active when nobody
    came back; the grid is built from the (small) set of cohorts.
    """
    first = first_registration_times(registered)
    users = first.select("initiator_id", week_start(utc_date("first")).alias("cohort_week"))
    loads = load_periods(app_loaded, "week")
    offsets = users.join(loads, "initiator_id").select(
        "cohort_week", "initiator_id", (F.datediff("start", "cohort_week") / 7).cast("int").alias("weeks_after")
    ).where(F.col("weeks_after").between(1, weeks))
    active = offsets.groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("active"))
    sizes = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("users"))
    grid = sizes.select("cohort_week", "users", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("weeks_after"))
    out = grid.join(active, ["cohort_week", "weeks_after"], "left")
    return out.select(
        "cohort_week",
        F.col("weeks_after").cast("int").alias("weeks_after"),
        "users",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        pct_half_up(F.coalesce("active", F.lit(0)), "users").alias("active_pct"),
    )


def rolling_retention_weekly(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Share of registered users loading on or after the Monday after their first week."""
    first = first_registration_times(registered).select(
        "initiator_id", F.date_add(week_start(utc_date("first")), 7).alias("due")
    )
    last = _timed(app_loaded).groupBy("initiator_id").agg(F.max("time").alias("last_load"))
    joined = first.join(last, "initiator_id", "left")
    returned = F.col("last_load").isNotNull() & (utc_date("last_load") >= F.col("due"))
    counts = joined.agg(F.count(F.lit(1)).alias("users"), F.count_if(returned).alias("returned"))
    return counts.select("users", "returned", pct_half_up("returned", "users").alias("returned_pct"))


def first_loads_after(first: DataFrame, app_loaded: DataFrame, load: Column | None = None) -> DataFrame:
    """(initiator_id, first, load): each user's least ``load`` timed strictly after ``first``.

    ``load`` is the load's time or a struct that begins with it; users without a
    later load are left out. Loads meet their user's ``first`` by user and date,
    then one row for each date by user, so the loads of a very active user are
    spread over tasks.
    """
    load = F.struct("time") if load is None else load
    loads = _timed(app_loaded).select("initiator_id", utc_date("time").alias("day"), load.alias("load"))
    same_day = first.select("initiator_id", utc_date("first").alias("day"), F.col("first").alias("since"))
    daily = (
        loads.join(same_day, ["initiator_id", "day"], "left")
        .where(F.col("since").isNull() | (F.col("load.time") > F.col("since")))
        .groupBy("initiator_id", "day")
        .agg(F.min("load").alias("load"))
    )
    later = daily.join(first, "initiator_id").where(F.col("load.time") > F.col("first"))
    return later.groupBy("initiator_id", "first").agg(F.min("load").alias("load"))


def time_to_first_return(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Per registered user: first registration, first load strictly after it, and the gap in ms."""
    first = first_registration_times(registered)
    returns = first_loads_after(first, app_loaded).select("initiator_id", F.col("load.time").alias("first_return_at"))
    return first.join(returns, "initiator_id", "left").select(
        "initiator_id",
        F.col("first").alias("registered_at"),
        "first_return_at",
        (F.unix_millis("first_return_at") - F.unix_millis("first")).alias("ms_to_return"),
    )


def return_time_curve(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Per full day since registration: users still observed, those returning then, and the share back by then.

    Users who have not returned count only up to the last time in either table,
    so recent registrations don't lower the share (a Kaplan-Meier estimate). Users
    are counted by day first; only those few rows are accumulated.
    """
    day = lambda end: F.floor((F.unix_micros(end) - F.unix_micros("registered_at")) / F.lit(MS_PER_DAY * 1000)).cast("int")
    last = registered.select("time").union(app_loaded.select("time")).agg(F.max("time")).scalar()
    daily = time_to_first_return(registered, app_loaded).groupBy(day(F.coalesce("first_return_at", last)).alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("first_return_at").alias("returned")
    )
    days = daily.agg(F.max("day").alias("longest")).where("longest is not null").select(F.explode(F.sequence(F.lit(0), "longest")).alias("day"))
    by_day = Window.orderBy("day")
    curve = days.join(daily, "day", "left").na.fill(0).withColumn("at_risk", F.sum("leaving").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    # a day on which all who are left return ends the product at 0, which has no logarithm
    staying = F.sum(F.when(F.col("returned") < F.col("at_risk"), F.log1p(-F.col("returned") / F.col("at_risk")))).over(by_day)
    over = F.max((F.col("returned") == F.col("at_risk")).cast("int")).over(by_day)
    return curve.select("day", "at_risk", "returned", F.when(over == 1, 1.0).otherwise(1 - F.exp(staying)).alias("returned_share"))


def _first_user_retention(users: DataFrame, group: str, app_loaded: DataFrame) -> DataFrame:
    """Per value of ``group``: users (initiator_id, first, group), and those loading in the week after ``first``'s."""
    due = users.select("initiator_id", group, F.date_add(week_start(utc_date("first")), 7).alias("start"))
    flagged = due.join(load_periods(app_loaded, "week").withColumn("hit", F.lit(True)), ["initiator_id", "start"], "left")
    counts = flagged.groupBy(group).agg(F.count(F.lit(1)).alias("users"), F.count("hit").alias("retained"))
    return counts.select(group, "users", "retained", pct_half_up("retained", "users").alias("retention_pct"))


def retention_by_registration_weekday(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Next-calendar-week retention per UTC weekday of the first registration, 1 for Monday."""
    weekday = (F.weekday(utc_date("first")) + 1).alias("weekday")
    return _first_user_retention(first_registration_times(registered).select("initiator_id", "first", weekday), "weekday", app_loaded)


def retention_by_device_weekly(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Next-calendar-week retention per device type of the first load after registering.

    Of several loads at that time the least known device type counts.
    """
    load = F.struct("time", F.col("device_type").isNull().alias("unknown"), "device_type")
    users = first_loads_after(first_registration_times(registered), app_loaded, load)
    return _first_user_retention(users.select("initiator_id", "first", "load.device_type"), "device_type", app_loaded)


def _group_retention(regs: DataFrame, group: str, load_weeks: DataFrame) -> DataFrame:
    """Next-week retention per value of ``group``; regs has (group, initiator_id, time)."""
    keyed = regs.select(group, "initiator_id", F.date_add(week_start(utc_date("time")), 7).alias("start")).distinct()
    flagged = keyed.join(load_weeks.withColumn("hit", F.lit(True)), ["initiator_id", "start"], "left")
    per_user = flagged.groupBy(group, "initiator_id").agg(F.coalesce(F.bool_or("hit"), F.lit(False)).alias("hit"))
    counts = per_user.groupBy(group).agg(F.count(F.lit(1)).alias("users"), F.count_if("hit").alias("retained"))
    return counts.select(group, "users", "retained", pct_half_up("retained", "users").alias("retention_pct"))


def retention_by_channel_weekly(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Next-calendar-week retention per registration channel (null is its own group)."""
    regs = _timed(registered).select("channel", "initiator_id", "time")
    return _group_retention(regs, "channel", load_periods(app_loaded, "week"))


def retention_by_campaign_weekly(parsed_log: DataFrame) -> DataFrame:
    """Next-calendar-week retention per campaign of users registering in the raw log.

    ``parsed_log`` is the parsed raw log; registrations and loads are its
    lines with event exactly 'registered' / 'app_loaded' and a known user and time.
    """
    usable = parsed_log.where(F.col("is_object") & F.col("initiator_id").isNotNull() & F.col("time").isNotNull())
    regs = usable.where(F.col("event") == "registered").select("campaign", "initiator_id", "time")
    loads = load_periods(usable.where(F.col("event") == "app_loaded"), "week")
    return _group_retention(regs, "campaign", loads)


def return_time_quantiles(registered: DataFrame, app_loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours to first return, and the exact population."""
    ttr = time_to_first_return(registered, app_loaded).where(F.col("ms_to_return").isNotNull())
    hours = F.col("ms_to_return") / F.lit(MS_PER_HOUR)
    agg = ttr.agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "users",
        F.when(F.col("users") > 0, F.col("_q")[0]).alias("p50_hours"),
        F.when(F.col("users") > 0, F.col("_q")[1]).alias("p90_hours"),
    )


def registrations_funnel_daily(registered: DataFrame, app_loaded: DataFrame, days: int = 7) -> DataFrame:
    """Per UTC date of users' first registration: users, those loading the same
    day after registering, and those loading within ``days`` days after it.

    A load counts when its time is strictly after the first registration;
    ``loaded_same_day`` needs it on the registration's UTC date and
    ``loaded_within_7_days`` within seven times 24 hours.
    """
    returns = time_to_first_return(registered, app_loaded)
    registration_date = utc_date("registered_at")
    soon = F.unix_micros("first_return_at") - F.unix_micros("registered_at") <= int(days) * MS_PER_DAY * 1000
    # the first load after registering is on the same day, or within the days, if any is
    return returns.groupBy(registration_date.alias("date")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(soon & (utc_date("first_return_at") == registration_date)).alias("loaded_same_day"),
        F.count_if(soon).alias("loaded_within_7_days"),
    )
