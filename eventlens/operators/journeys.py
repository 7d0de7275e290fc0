"""What users do over time: visits, weekly growth, and first actions that go with returning.

A very active account never is one task's work: its events are first reduced to
one row for each instant, hour or week, in parts that are spread over tasks, and
only those rows meet by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.metrics import pct_half_up
from eventlens.functions.parsing import parse_lines
from eventlens.functions.periods import utc_date, week_start
from eventlens.operators.cohorts import load_periods

SESSION_GAP_MS = 1_800_000
_HOUR = 3_600_000_000


def user_events(event_log: DataFrame) -> DataFrame:
    """``initiator_id, time, event`` of log lines with a user and a time, lines of equal text once."""
    parsed = parse_lines(event_log.select("line", F.sha2("line", 256).alias("text")), keep=["text"])
    timed = parsed.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull())
    return timed.select("initiator_id", "time", "event", "text").distinct().drop("text")


def _joined_spans(spans: DataFrame, within: list[str], gap: int) -> DataFrame:
    """Spans of events joined where at most ``gap`` microseconds lie between them, for each ``within``."""
    order = Window.partitionBy(*within).orderBy("start")
    opens = F.coalesce(F.col("start") - F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) > gap, F.lit(True))
    numbered = spans.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(order))
    return numbered.groupBy(*within, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("app_loads").alias("app_loads")
    )


def user_sessions(event_log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's visits: events at most ``gap_ms`` apart, over midnight too.

    Events are joined within each hour of a user first, then the hours' few spans
    within the user.
    """
    moment = F.unix_micros("time")
    instants = user_events(event_log).groupBy("initiator_id", moment.alias("start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event") == "app_loaded").alias("app_loads")
    )
    hours = instants.withColumns({"end": F.col("start"), "hour": F.floor(F.col("start") / _HOUR)})
    spans = _joined_spans(hours, ["initiator_id", "hour"], gap_ms * 1000)
    return _joined_spans(spans.drop("hour", "number"), ["initiator_id"], gap_ms * 1000).select(
        "initiator_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "events", "app_loads"
    )


def event_transitions(event_log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Which action follows which within ``gap_ms``, and after which none does (null).

    An event's successor is in its own stretch of twice the gap or early in the
    next one, so each stretch of a user is a group of its own, with the events of
    the next one's first half added as successors only.
    """
    gap = gap_ms * 1000
    at = F.unix_micros("time")
    stretch = F.floor(at / (2 * gap))
    places = F.array(F.struct(stretch.alias("stretch"), F.lit(True).alias("own")), F.struct((stretch - 1).alias("stretch"), F.lit(False).alias("own")))
    events = user_events(event_log).where("event is not null").select(
        "initiator_id", "event", at.alias("at"), F.inline(F.when(at - stretch * 2 * gap <= gap, places).otherwise(F.slice(places, 1, 1)))
    )
    following = F.lead(F.struct("at", "event")).over(Window.partitionBy("initiator_id", "stretch").orderBy("at", "event"))
    pairs = events.withColumn("next", following).where("own").select(
        "initiator_id", "event", F.when(F.col("next.at") - F.col("at") <= gap, F.col("next.event")).alias("next_event")
    )
    per_user = pairs.groupBy("event", "next_event", "initiator_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy("event", "next_event").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users"))
    total = F.sum("transitions").over(Window.partitionBy("event"))
    return counts.withColumn("total", total).select("event", "next_event", "transitions", "users", pct_half_up("transitions", "total").alias("share_pct"))


def fill_missing_devices(lines: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Give ``lines`` (parsed log lines) without a device type the one that their user last reported.

    Reports are lines and app loads with a user, a time and a device type; of
    several at one time the least type counts. Each date of a user is filled by
    itself, then from the last report of the user's earlier dates, so a very active
    user is spread over tasks. ``lines`` are read twice: pass stored ones.
    """
    known = F.col("initiator_id").isNotNull() & F.col("time").isNotNull()
    columns = ["line_id", "event", "initiator_id", "time", "device_type"]
    loads = app_loaded.where(known & F.col("device_type").isNotNull()).select("initiator_id", "time", "device_type").distinct()
    rows = lines.select(*columns).unionByName(loads, allowMissingColumns=True).withColumn(
        # lines that nothing can fill are dealt out evenly
        "day", F.when(known, F.unix_date(utc_date("time"))).otherwise(F.hash("line_id"))
    )
    report = F.when(known & F.col("device_type").isNotNull(), F.struct("time", "device_type"))

    last = rows.where(report.isNotNull()).groupBy("initiator_id", "day", "time").agg(F.min("device_type").alias("device_type"))
    last = last.groupBy("initiator_id", "day").agg(F.max(F.struct("time", "device_type")).alias("last"))
    # each date's last report serves the user's dates up to the next one with a report, that one included
    asked = rows.where(known & F.col("device_type").isNull()).select("initiator_id", "day").distinct()
    days = asked.join(last, ["initiator_id", "day"], "full")
    earlier = F.last("last", ignorenulls=True).over(Window.partitionBy("initiator_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("initiator_id", "day", earlier.alias("earlier")).where("earlier is not null")

    least = F.min(report).over(Window.partitionBy("initiator_id", "day", "time"))
    so_far = Window.partitionBy("initiator_id", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("least", least).withColumn("found", F.last("least", ignorenulls=True).over(so_far)).where("line_id is not null")
    filled = within.join(carried, ["initiator_id", "day"], "left").withColumn(
        "used", F.when(known & F.col("device_type").isNull(), F.coalesce("found", "earlier"))
    )
    return filled.select(*columns[:-1], F.coalesce("device_type", "used.device_type").alias("device_type"), F.col("used.time").alias("reported_at"))


def weekly_user_growth(app_loaded: DataFrame) -> DataFrame:
    """Per calendar week: active users, those new, kept or back after a pause, and those who left.

    Weeks without an active user, between the first and the last with one, have a row too.
    """
    weeks = load_periods(app_loaded, "week")
    last = F.lag("start").over(Window.partitionBy("initiator_id").orderBy("start"))
    before = F.datediff("start", "last")
    counted = weeks.withColumn("last", last).groupBy("start").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("last").isNull()).alias("new_users"), F.count_if(before == 7).alias("retained"), F.count_if(before > 7).alias("resurrected")
    )
    ends = counted.agg(F.min("start").alias("first"), F.max("start").alias("last")).where("first is not null")
    calendar = ends.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("start"))
    rows = calendar.join(counted, "start", "left").na.fill(0)
    churned = F.coalesce(F.lag("active").over(Window.orderBy("start")), F.lit(0)) - F.col("retained")  # one row a week
    return rows.select(F.col("start").alias("week_start"), "active", "new_users", "retained", "resurrected", churned.alias("churned"))


def retention_by_early_action(event_log: DataFrame) -> DataFrame:
    """Next-week retention of new users with and without each action in their registration week.

    A user's action counts if it lies between the first registration and the end
    of its week. Users without an action are all users less those with it.
    """
    parsed = parse_lines(event_log, keep=[]).where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull() & F.col("event").isNotNull())
    weekly = parsed.groupBy("initiator_id", "event", week_start(utc_date("time")).alias("week")).agg(F.min("time").alias("earliest"), F.max("time").alias("latest"))
    first = weekly.where("event = 'registered'").groupBy("initiator_id").agg(F.min("earliest").alias("first"))
    own = weekly.join(first.withColumn("first_week", week_start(utc_date("first"))), "initiator_id")
    early = (F.col("event") != "registered") & (F.col("week") == F.col("first_week")) & (F.col("latest") >= F.col("first"))
    back = (F.col("event") == "app_loaded") & (F.datediff("week", "first_week") == 7)
    users = own.groupBy("initiator_id").agg(F.max(back.cast("int")).alias("retained"), F.collect_set(F.when(early, F.col("event"))).alias("actions"))
    # the empty action stands for all users, so that one pass counts both
    counts = users.select("retained", F.explode(F.concat(F.transform("actions", lambda a: F.struct(a.alias("action"))), F.array(F.struct(F.lit(None).cast("string").alias("action"))))).alias("of"))
    counts = counts.groupBy("of.action").agg(F.count(F.lit(1)).alias("users"), F.sum("retained").alias("retained"))
    total = lambda name: counts.where("action is null").select(name).scalar()
    rows = counts.where("action is not null").select(
        "action", F.col("users").alias("users_with"), F.col("retained").alias("retained_with"), (total("users") - F.col("users")).alias("users_without"), (total("retained") - F.col("retained")).alias("retained_without")
    )
    return rows.select(
        "action", "users_with", "retained_with", pct_half_up("retained_with", "users_with").alias("pct_with"),
        "users_without", "retained_without", pct_half_up("retained_without", "users_without").alias("pct_without"),
    )
