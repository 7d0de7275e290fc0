"""Table schemas and schema conformance.

The raw log has seven text fields. Each stored event table has its own
attribute column first, then ``event, time, initiator_id, date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw log fields, in the raw record's order; all text.
RAW_FIELDS = ("initiator_id", "timestamp", "event", "device_type", "browser_version", "channel", "campaign")

RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in RAW_FIELDS])

# Event types the ingest stores, and each one's own attribute column.
EVENT_ATTRIBUTE = {"registered": "channel", "app_loaded": "device_type"}

COMMON_COLUMNS = ("event", "time", "initiator_id", "date")

_TYPES = {
    "channel": T.StringType(),
    "device_type": T.StringType(),
    "event": T.StringType(),
    "time": T.TimestampType(),
    "initiator_id": T.LongType(),
    "date": T.DateType(),
}

# The event_log landing table: one row per received line.
EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Union layout of both tables, with the table name first.
COMBINED_COLUMNS = ("table", "channel", "device_type", "event", "time", "initiator_id", "date")


def check_event(event: str) -> str:
    if event not in EVENT_ATTRIBUTE:
        raise ValueError(f"unknown event type {event!r}; expected one of {sorted(EVENT_ATTRIBUTE)}")
    return event


def table_columns(event: str) -> tuple[str, ...]:
    """Stored column order of an event table."""
    return (EVENT_ATTRIBUTE[check_event(event)], *COMMON_COLUMNS)


def table_schema(event: str) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[c]) for c in table_columns(event)])


def _require(df: DataFrame, names, what: str) -> None:
    have = {c.lower() for c in df.columns}
    missing = [n for n in names if n.lower() not in have]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; has {df.columns}")


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the seven raw fields as text; extra columns pass, missing ones fail."""
    _require(df, RAW_FIELDS, "raw log")
    return df.select(*[F.col(n).cast("string").alias(n) for n in RAW_FIELDS])


def conform_event_table(df: DataFrame, event: str) -> DataFrame:
    """Select an event table's five columns in stored order with their types.

    Values that do not fit the type become null rather than failing the job.
    """
    cols = table_columns(event)
    _require(df, cols, f"{event} table")
    return df.select(*[F.col(c).try_cast(_TYPES[c]).alias(c) for c in cols])
