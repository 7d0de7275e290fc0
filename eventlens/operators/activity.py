"""Activity reports over the event tables: active users, loads and profiles.

Distinct-user counts are computed in two aggregation steps, first per
(group, user) and then per group, so both steps combine map-side and a heavy
user shrinks to one row per group per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.periods import month_start, utc_date, week_start


def _rows_and_users(df: DataFrame, keys: list[str], rows_name: str, users_name: str) -> DataFrame:
    """Per group of ``keys``: all rows, and distinct non-null initiator_id."""
    per_user = df.groupBy(*keys, "initiator_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*keys).agg(
        F.sum("_n").alias(rows_name),
        F.count("initiator_id").alias(users_name),
    )


def daily_active_users(app_loaded: DataFrame) -> DataFrame:
    """Per non-null date: distinct users and all loads."""
    loads = app_loaded.where(F.col("date").isNotNull()).select("date", "initiator_id")
    return _rows_and_users(loads, ["date"], "loads", "active_users").select("date", "active_users", "loads")


def weekly_active_users(app_loaded: DataFrame) -> DataFrame:
    """Per Monday-start UTC week with a timed load: distinct users and loads."""
    loads = app_loaded.where(F.col("time").isNotNull()).select(week_start(utc_date("time")).alias("week_start"), "initiator_id")
    return _rows_and_users(loads, ["week_start"], "loads", "active_users").select("week_start", "active_users", "loads")


def monthly_active_users(app_loaded: DataFrame) -> DataFrame:
    """Per UTC calendar month with a timed load: distinct users and loads."""
    loads = app_loaded.where(F.col("time").isNotNull()).select(month_start(utc_date("time")).alias("month_start"), "initiator_id")
    return _rows_and_users(loads, ["month_start"], "loads", "active_users").select("month_start", "active_users", "loads")


def stickiness_dau_mau(app_loaded: DataFrame) -> DataFrame:
    """Per month: mean daily active users over active dates, monthly active users, their ratio."""
    base = app_loaded.where(F.col("initiator_id").isNotNull() & F.col("date").isNotNull()).select("date", "initiator_id")
    user_days = base.distinct().withColumn("month_start", month_start("date"))
    dau = user_days.groupBy("month_start", "date").agg(F.count(F.lit(1)).alias("dau"))
    avg_dau = dau.groupBy("month_start").agg(F.avg("dau").alias("avg_dau"))
    mau = user_days.select("month_start", "initiator_id").distinct().groupBy("month_start").agg(F.count(F.lit(1)).alias("mau"))
    return avg_dau.join(mau, "month_start").select(
        "month_start", "avg_dau", "mau", (F.col("avg_dau") / F.col("mau")).alias("stickiness")
    )


def registrations_by_channel_daily(registered: DataFrame) -> DataFrame:
    """Per (date, channel), null channel as its own group: rows and distinct users."""
    regs = registered.where(F.col("date").isNotNull()).select("date", "channel", "initiator_id")
    return _rows_and_users(regs, ["date", "channel"], "registrations", "users").select("date", "channel", "registrations", "users")


def loads_by_device_daily(app_loaded: DataFrame) -> DataFrame:
    """Per (date, device_type), null device as its own group: loads and distinct users."""
    loads = app_loaded.where(F.col("date").isNotNull()).select("date", "device_type", "initiator_id")
    return _rows_and_users(loads, ["date", "device_type"], "loads", "users").select("date", "device_type", "loads", "users")


def first_registration_times(registered: DataFrame) -> DataFrame:
    """(initiator_id, first) for users with a non-null registration time."""
    return (
        registered.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull())
        .groupBy("initiator_id")
        .agg(F.min("time").alias("first"))
    )


def new_vs_returning_loads_daily(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Daily loads by the user's state: new, returning, before_registration, unregistered.

    Loads are first reduced to (user, date) counts, so the join to each user's
    first registration handles one row per user-day.
    """
    user_days = (
        app_loaded.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull())
        .groupBy("initiator_id", utc_date("time").alias("date"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    first = first_registration_times(registered).select("initiator_id", utc_date("first").alias("first_date"))
    joined = user_days.join(first, "initiator_id", "left")
    kind = (
        F.when(F.col("first_date").isNull(), "unregistered")
        .when(F.col("date") < F.col("first_date"), "before_registration")
        .when(F.col("date") == F.col("first_date"), "new")
        .otherwise("returning")
    )
    return joined.groupBy("date", kind.alias("kind")).agg(
        F.sum("_n").alias("loads"), F.count(F.lit(1)).alias("users")
    )


def _load_profile(app_loaded: DataFrame) -> DataFrame:
    """Per user: loads, first_load, last_load, active_days (distinct non-null dates)."""
    per_day = (
        app_loaded.where(F.col("initiator_id").isNotNull())
        .groupBy("initiator_id", "date")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("time").alias("_min"), F.max("time").alias("_max"))
    )
    return per_day.groupBy("initiator_id").agg(
        F.sum("_n").alias("loads"),
        F.min("_min").alias("first_load"),
        F.max("_max").alias("last_load"),
        F.count("date").alias("active_days"),
    )


def _registration_profile(registered: DataFrame) -> DataFrame:
    return (
        registered.where(F.col("initiator_id").isNotNull())
        .groupBy("initiator_id")
        .agg(F.count(F.lit(1)).alias("registrations"), F.min("time").alias("first_registration"))
    )


SUMMARY_COLUMNS = ("initiator_id", "registrations", "first_registration", "loads", "first_load", "last_load", "active_days")


def user_activity_summary(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """One profile row per user of either table; missing counts are 0, times null."""
    regs = _registration_profile(registered)
    loads = _load_profile(app_loaded)
    return regs.join(loads, "initiator_id", "full_outer").select(
        "initiator_id",
        F.coalesce("registrations", F.lit(0)).alias("registrations"),
        "first_registration",
        F.coalesce("loads", F.lit(0)).alias("loads"),
        "first_load",
        "last_load",
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
    )


def top_users_by_loads(app_loaded: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with most loads (ties by smaller id), with rank and active days.

    The top-k is taken per partition and merged, so only ``n`` rows per task
    reach the final ranking.
    """
    per_day = app_loaded.where(F.col("initiator_id").isNotNull()).groupBy("initiator_id", "date").agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_day.groupBy("initiator_id").agg(F.sum("_n").alias("loads"), F.count("date").alias("active_days"))
    top = per_user.orderBy(F.col("loads").desc(), F.col("initiator_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("loads").desc(), F.col("initiator_id").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "initiator_id", "loads", "active_days")


def first_registration_per_user(registered: DataFrame) -> DataFrame:
    """Earliest registration per user with its channel, and the user's row count.

    Among rows at the earliest time (all rows when no time is known) the
    smallest non-null channel wins; the choice is one min over a sort key.
    """
    regs = registered.where(F.col("initiator_id").isNotNull())
    pick = F.struct(
        F.col("time").isNull().alias("no_time"),
        F.col("time").alias("time"),
        F.col("channel").isNull().alias("no_channel"),
        F.col("channel").alias("channel"),
    )
    agg = regs.groupBy("initiator_id").agg(F.min(pick).alias("_p"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "initiator_id",
        F.col("_p.time").alias("registered_at"),
        F.col("_p.channel").alias("channel"),
        "rows",
    )
