"""Selecting event types from the parsed log and shaping them as tables."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import parse_lines
from eventlens.functions.periods import utc_date
from eventlens.sources.schemas import COMMON_COLUMNS, EVENT_ATTRIBUTE, check_event, table_columns


def filter_event_type(df: DataFrame, event: str) -> DataFrame:
    """Rows whose ``event`` equals ``event`` exactly (case and spaces matter)."""
    return df.where(F.col("event") == F.lit(event))


def project_event_table(df: DataFrame, event: str) -> DataFrame:
    """The stored columns of an event table: own attribute, event, time, initiator_id, date."""
    return df.select(*table_columns(check_event(event)))


def project_registered(df: DataFrame) -> DataFrame:
    return project_event_table(df, "registered")


def project_app_loaded(df: DataFrame) -> DataFrame:
    return project_event_table(df, "app_loaded")


def may_hold_event(line: Column, event: str) -> Column:
    """Cheap, exact pre-filter on raw text before JSON parsing.

    A line whose decoded ``event`` is ``event`` either contains the word
    literally or spells some character with a ``\\u`` escape, so lines with
    neither can be skipped without parsing.
    """
    return line.contains(event) | line.contains("\\u")


def event_rows(event_log: DataFrame, event: str, line_col: str = "line") -> DataFrame:
    """One event type's table rows from raw lines, parsed once per candidate line."""
    check_event(event)
    candidates = event_log.where(may_hold_event(F.col(line_col), event))
    parsed = parse_lines(candidates, line_col=line_col, keep=[])
    return project_event_table(filter_event_type(parsed.where("is_object"), event), event)


def stored_event_candidates(event_log: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw lines that may hold any stored event type (see :func:`may_hold_event`)."""
    line = F.col(line_col)
    holds = functools.reduce(lambda a, b: a | b, [line.contains(e) for e in EVENT_ATTRIBUTE])
    return event_log.where(holds | line.contains("\\u"))


def stored_event_rows(event_log: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of every stored event type from raw lines, each line parsed once.

    Columns: those to ``keep``, then ``channel, device_type, event, time,
    initiator_id, date``; the pre-filter keeps only lines that can hold a stored
    event type.
    """
    parsed = parse_lines(stored_event_candidates(event_log, line_col), line_col=line_col, keep=list(keep))
    return parsed.where(F.col("is_object") & F.col("event").isin(*EVENT_ATTRIBUTE)).select(
        *keep, "channel", "device_type", "event", "time", "initiator_id", "date"
    )


def tables_from_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """Split :func:`stored_event_rows` output into one frame per stored event type."""
    return {event: project_event_table(filter_event_type(rows, event), event) for event in EVENT_ATTRIBUTE}


#: A time with or without fraction and zone, its date set off by T or a space: date, time of day, fraction, zone.
LOOSE_TIME_RE = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def mended_event(event: Column) -> Column:
    """An event name without surrounding spaces and with A-Z in lower case."""
    return F.translate(F.trim(event), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mended_time(timestamp: Column) -> Column:
    """UTC TIMESTAMP from the looser forms that clients send; UTC where no zone is given, null where no form fits."""
    part = lambda group: F.regexp_extract(timestamp, LOOSE_TIME_RE, group)
    zone = F.when(part(4) == "", "Z").otherwise(part(4))
    text = F.concat(part(1), F.lit(" "), part(2), F.lit("."), F.rpad(part(3), 6, "0"), zone)
    return F.when(timestamp.rlike(LOOSE_TIME_RE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


def rejected_events(event_log: DataFrame) -> DataFrame:
    """Registrations and app loads that the strict rules lose by the event's spelling or the time's form.

    One row per line, with the mended event and time, as the stored tables have
    them. ``stored_without_time`` tells that the strict ingest keeps the line's
    row, with a null time.
    """
    # a line that spells no stored event in any case, nor any \u escape, can hold none and is not parsed
    parsed = parse_lines(stored_event_candidates(event_log.select("line_id", "line", F.lower("line").alias("folded")), "folded"), keep=["line_id"])
    event, time = mended_event(F.col("event")), mended_time(F.col("timestamp"))
    strict = F.coalesce(F.col("event").isin(*EVENT_ATTRIBUTE), F.lit(False))
    mended = parsed.select(
        "line_id", "channel", "device_type", event.alias("event"), time.alias("time"), "initiator_id", strict.alias("strict"), F.col("time").isNull().alias("lost")
    )
    rejected = mended.where(F.col("event").isin(*EVENT_ATTRIBUTE) & F.col("initiator_id").isNotNull() & F.col("time").isNotNull() & (~F.col("strict") | F.col("lost")))
    own = [F.when(F.col("event") == event, F.col(name)).alias(name) for event, name in EVENT_ATTRIBUTE.items()]
    return rejected.select("line_id", *own, "event", "time", "initiator_id", utc_date("time").alias("date"), F.col("strict").alias("stored_without_time"))


def stacked_tables(rows: DataFrame) -> DataFrame:
    """:func:`stored_event_rows` output as both tables' rows with a ``table`` column, in one pass."""
    own = [F.when(F.col("event") == event, F.col(name)).alias(name) for event, name in EVENT_ATTRIBUTE.items()]
    return rows.select(F.col("event").alias("table"), *own, *COMMON_COLUMNS)


def split_events(event_log: DataFrame, line_col: str = "line") -> dict[str, DataFrame]:
    """Fan raw lines out into one lazy table per stored event type.

    Each table's plan reads only the line column and parses only lines that
    can hold its event. Writers that produce both tables should rather parse
    once with :func:`stored_event_rows` and persist the result
    (see :func:`eventlens.plans.ingest.ingest_event_log`).
    """
    return {event: event_rows(event_log, event, line_col) for event in EVENT_ATTRIBUTE}


def user_ids(df: DataFrame, name: str = "initiator_id") -> DataFrame:
    """Narrow a table to its user id column, renamed to ``name``."""
    return df.select(F.col("initiator_id").alias(name))


def union_user_ids(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """All user ids of both tables, duplicates kept (UNION ALL)."""
    return user_ids(app_loaded).unionByName(user_ids(registered))
