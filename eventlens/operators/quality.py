"""Data-quality checks on the raw log and the event tables.

These answer the questions a data team asks before trusting the metric: are
registrations unique per user, are timestamps unique, did every loading user
register, which raw lines are unusable and why, and how late lines land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import line_fields, parse_lines, unreadable_ids
from eventlens.functions.periods import this_month_key, this_week_key, next_month_key, next_week_key, utc_date
from eventlens.operators.activity import first_registration_times
from eventlens.sources.schemas import EVENT_ATTRIBUTE

STORED_EVENTS = tuple(EVENT_ATTRIBUTE)
MS_PER_DAY = 86_400_000


def first_failure():
    """The first check a parsed line fails, or null when it gives a complete event.

    Checks, in order: not_object, no_event, bad_id, bad_time.
    """
    return (
        F.when(~F.col("is_object"), "not_object")
        .when(F.col("event").isNull(), "no_event")
        .when(F.col("initiator_id").isNull(), "bad_id")
        .when(F.col("time").isNull(), "bad_time")
    )


def bad_log_lines(event_log: DataFrame) -> DataFrame:
    """Raw lines that cannot give a complete event, with the first failing reason."""
    parsed = parse_lines(event_log, keep=["line_id", "source_file", "line_no", "line"])
    return parsed.select("line_id", "source_file", "line_no", first_failure().alias("reason"), "line").where(
        F.col("reason").isNotNull()
    )


def unknown_event_types(event_log: DataFrame) -> DataFrame:
    """Lines per event value the ingest does not store, flagging near misses."""
    parsed = parse_lines(event_log, keep=[]).where("is_object")
    other = parsed.where(F.col("event").isNull() | ~F.col("event").isin(*STORED_EVENTS))
    counts = other.groupBy("event").agg(F.count(F.lit(1)).alias("lines"))
    folded = F.lower(F.regexp_replace("event", r"^\s+|\s+$", ""))
    return counts.select("event", "lines", F.when(folded.isin(*STORED_EVENTS), folded).alias("near_match"))


def repeat_registrations(registered: DataFrame) -> DataFrame:
    """Users with two or more distinct registration times."""
    per_time = registered.where(F.col("initiator_id").isNotNull()).groupBy("initiator_id", "time").agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_time.groupBy("initiator_id").agg(
        F.count("time").alias("registrations"),
        F.sum("_n").alias("rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return per_user.where(F.col("registrations") >= 2)


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` dealt over partitions of the size that adaptive execution is told to aim at.

    A task that aggregates nearly distinct rows holds most of them in memory.
    What it is given here depends neither on the input's size nor on how tightly
    its files are packed, and equal rows are still spread over many tasks.
    """
    return rows.withColumn("_deal", F.monotonically_increasing_id()).hint("rebalance", "_deal").drop("_deal")


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    cols = df.columns
    usable = _dealt(df.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull()))
    per_row = usable.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_pair = per_row.groupBy("initiator_id", "time").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_pair.where(F.col("copies") >= 2).select(F.lit(table).alias("table"), "initiator_id", "time", "copies", "distinct_rows")


def duplicate_event_rows(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """(user, time) pairs stored more than once in a table, with how many rows differ."""
    return _duplicates(registered, "registered").unionByName(_duplicates(app_loaded, "app_loaded"))


def loads_without_registration(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Loading users with no registration row at all, with their load counts and span."""
    per_user = (
        app_loaded.where(F.col("initiator_id").isNotNull())
        .groupBy("initiator_id")
        .agg(F.count(F.lit(1)).alias("loads"), F.min("time").alias("first_load"), F.max("time").alias("last_load"))
    )
    registered_users = registered.where(F.col("initiator_id").isNotNull()).select("initiator_id").distinct()
    return per_user.join(registered_users, "initiator_id", "left_anti")


def loads_before_registration(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Users whose first load precedes their first registration, with the early loads."""
    first = first_registration_times(registered).withColumnRenamed("first", "first_registration")
    loads = app_loaded.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull()).select("initiator_id", "time")
    joined = loads.join(first, "initiator_id")
    per_user = joined.groupBy("initiator_id", "first_registration").agg(
        F.min("time").alias("first_load"),
        F.count_if(F.col("time") < F.col("first_registration")).alias("early_loads"),
    )
    return per_user.where(F.col("first_load") < F.col("first_registration")).select(
        "initiator_id", "first_load", "first_registration", "early_loads"
    )


def _check_rows(stats: DataFrame, table: str, names) -> DataFrame:
    """Unpivot a one-row frame of counts into (table, check, value) rows."""
    entries = [
        F.struct(F.lit(table).alias("table"), F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("value"))
        for n in names
    ]
    return stats.select(F.inline(F.array(*entries)))


def _table_checks(df: DataFrame, table: str) -> DataFrame:
    """rows, null_id, null_time, repeated_rows, users, repeated_user_time for one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    row_stats = per_row.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("initiator_id").isNull(), F.col("_n"))).alias("null_id"),
        F.sum(F.when(F.col("time").isNull(), F.col("_n"))).alias("null_time"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    pairs = df.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull()).groupBy("initiator_id", "time").agg(
        F.count(F.lit(1)).alias("_n")
    )
    pair_stats = pairs.agg((F.sum("_n") - F.count(F.lit(1))).alias("repeated_user_time"))
    users = df.where(F.col("initiator_id").isNotNull()).select("initiator_id").distinct().agg(F.count(F.lit(1)).alias("users"))
    return (
        _check_rows(row_stats, table, ["rows", "null_id", "null_time", "repeated_rows"])
        .unionByName(_check_rows(users, table, ["users"]))
        .unionByName(_check_rows(pair_stats, table, ["repeated_user_time"]))
    )


def data_quality_report(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """One row per (table, check) with its count; see the module docstring."""
    reg_times = registered.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull()).groupBy("initiator_id").agg(
        F.count_distinct("time").alias("_times"), F.min("time").alias("_first_reg")
    )
    multi = reg_times.agg(F.count_if(F.col("_times") >= 2).alias("multi_registration_users"))
    load_users = app_loaded.where(F.col("initiator_id").isNotNull()).groupBy("initiator_id").agg(F.min("time").alias("_first_load"))
    reg_users = registered.where(F.col("initiator_id").isNotNull()).groupBy("initiator_id").agg(F.min("time").alias("_first_reg"))
    joined = load_users.join(reg_users.withColumn("_registered", F.lit(True)), "initiator_id", "left")
    cross = joined.agg(
        F.count_if(F.col("_registered").isNull()).alias("users_without_registration"),
        F.count_if(F.col("_first_load") < F.col("_first_reg")).alias("users_loading_before_registration"),
    )
    cross_rows = _check_rows(cross, "app_loaded", ["users_without_registration", "users_loading_before_registration"])
    return (
        _table_checks(registered, "registered")
        .unionByName(_table_checks(app_loaded, "app_loaded"))
        .unionByName(_check_rows(multi, "registered", ["multi_registration_users"]))
        .unionByName(cross_rows)
    )


def ingest_file_audit(event_log: DataFrame) -> DataFrame:
    """Per landing file: lines, JSON objects, rows for each table, rows with null time or id, time span."""
    parsed = parse_lines(event_log, keep=["source_file", "arrived_at"])
    stored = F.col("is_object") & F.col("event").isin(*STORED_EVENTS)
    return parsed.groupBy("source_file").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_object").alias("objects"),
        F.count_if(F.col("is_object") & (F.col("event") == "registered")).alias("registered"),
        F.count_if(F.col("is_object") & (F.col("event") == "app_loaded")).alias("app_loaded"),
        F.count_if(stored & F.col("time").isNull()).alias("null_time"),
        F.count_if(stored & F.col("initiator_id").isNull()).alias("null_id"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def late_arriving_events(event_log: DataFrame, late_after_ms: int = MS_PER_DAY) -> DataFrame:
    """Per event date: timed lines, lines landing more than a day late, and delay extremes."""
    parsed = parse_lines(event_log, keep=["arrived_at"]).where(F.col("is_object") & F.col("time").isNotNull())
    delay = F.unix_millis("arrived_at") - F.unix_millis("time")
    timed = parsed.select(utc_date("time").alias("date"), delay.alias("delay"))
    return timed.groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > late_after_ms).alias("late_lines"),
        F.max("delay").alias("max_delay_ms"),
        F.min("delay").alias("min_delay_ms"),
    )


def dedupe_event_log(event_log: DataFrame) -> DataFrame:
    """Keep the first delivery, by (arrived_at, source_file, line_no), of each distinct line text.

    One aggregation over the exact text; the earliest delivery is a min over
    a sort key, combined map-side, so a text repeated very often (blank
    lines, a retrying client) is reduced in each task before the shuffle.
    """
    first = F.struct("arrived_at", "source_file", "line_no", "line_id")
    kept = _dealt(event_log).groupBy("line").agg(F.min(first).alias("_k"))
    return kept.select(
        F.col("_k.line_id").alias("line_id"),
        F.col("_k.source_file").alias("source_file"),
        F.col("_k.line_no").alias("line_no"),
        F.col("_k.arrived_at").alias("arrived_at"),
        "line",
    )


def event_period_keys(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Every stored row with its legacy text and integer period keys (this and next)."""

    def keyed(df: DataFrame, table: str) -> DataFrame:
        d = utc_date("time")
        return df.select(
            F.lit(table).alias("table"),
            "initiator_id",
            "time",
            this_week_key(d).alias("week_key"),
            next_week_key(d).alias("next_week_key"),
            this_month_key(d).alias("month_key"),
            next_month_key(d).alias("next_month_key"),
            F.year(d).alias("year_key"),
            (F.year(d) + 1).alias("next_year_key"),
        )

    return keyed(registered, "registered").unionByName(keyed(app_loaded, "app_loaded"))


def quarantine_summary(event_log: DataFrame) -> DataFrame:
    """Per UTC day of arrival and reason: how many raw lines the ingest sets aside."""
    parsed = parse_lines(event_log, keep=["arrived_at"])
    bad = parsed.select(utc_date("arrived_at").alias("arrival_date"), first_failure().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return bad.groupBy("arrival_date", "reason").agg(F.count(F.lit(1)).alias("lines"))


def unreadable_user_ids(event_log: DataFrame) -> DataFrame:
    """User ids that are no integer, as clients wrote them, with how often and when they arrived."""
    arrived = F.col("arrived_at")
    return unreadable_ids(event_log, keep=["arrived_at"]).groupBy("raw_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min(arrived).alias("first_arrived_at"), F.max(arrived).alias("last_arrived_at")
    )


def log_field_profile(event_log: DataFrame) -> DataFrame:
    """Per field that clients send and type of its value: lines, and their first and last arrival."""
    return line_fields(event_log, ["arrived_at"]).groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at")
    )
