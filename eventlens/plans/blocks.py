"""The building blocks as jobs over a folder of tables.

Each job applies one building block to the whole given tables and returns
its rows, so every block can be run, inspected and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import periods
from eventlens.functions.parsing import event_time, parse_lines
from eventlens.operators import events, retention
from eventlens.plans.reports import app_loaded, event_log, registered
from eventlens.session import fresh_dir
from eventlens.sources import schemas, tables


def read_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """The seven raw fields of every log line that is one JSON object, as text (absent fields null)."""
    parsed = parse_lines(event_log(spark, folder), keep=["line_id"], typed_id=False)
    return parsed.where("is_object").select("line_id", *schemas.RAW_FIELDS)


def conform_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events narrowed to the seven raw fields, all as text."""
    return schemas.conform_raw(read_raw_events(spark, folder))


def conform_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored tables conformed to their typed, ordered columns and stacked."""
    reg = schemas.conform_event_table(registered(spark, folder), "registered")
    app = schemas.conform_event_table(app_loaded(spark, folder), "app_loaded")
    return tables.combine_tables(reg, app)


def read_registered(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_registered(spark, f"{folder.rstrip('/')}/registered.parquet")


def read_app_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_app_loaded(spark, f"{folder.rstrip('/')}/app_loaded.parquet")


def write_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations written as a date-partitioned table, read back by path."""
    root = fresh_dir(spark, "partitioned")
    path = tables.write_event_table(registered(spark, folder), root, "registered")
    return tables.read_registered(spark, path)


def register_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """App loads written partitioned, registered as a catalog table and read by name."""
    from eventlens.plans.ingest import ensure_database, new_database_name

    root = fresh_dir(spark, "catalog")
    database = ensure_database(spark, new_database_name("blocks"), root)
    path = tables.write_event_table(app_loaded(spark, folder), root, "app_loaded")
    tables.register_table(spark, f"{database}.app_loaded", path, "app_loaded")
    return spark.table(f"{database}.app_loaded")


def _stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(event_log(spark, folder), keep=[]).where("is_object")


def filter_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed log lines whose event is exactly 'registered'."""
    return events.filter_event_type(_stored_rows(spark, folder), "registered").drop("is_object")


def project_registered(spark: SparkSession, folder: str) -> DataFrame:
    return events.project_registered(events.filter_event_type(_stored_rows(spark, folder), "registered"))


def project_app_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return events.project_app_loaded(events.filter_event_type(_stored_rows(spark, folder), "app_loaded"))


def add_period_key(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with ``join_key``, the first day of the calendar week after each."""
    return periods.add_period_key(registered(spark, folder), lambda d: periods.next_period_start(d, "week"))


def project_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Registration-side user ids, renamed for a join."""
    return events.user_ids(registered(spark, folder), "registered_id")


def union_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """User ids of both tables, duplicates kept."""
    return events.union_user_ids(registered(spark, folder), app_loaded(spark, folder))


def count_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null user ids over both tables."""
    return retention.count_distinct_users(union_user_ids(spark, folder))


def count_retained_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with a load in the calendar week after a registration week."""
    return retention.retention(registered(spark, folder), app_loaded(spark, folder), "week").select(
        F.col("target").alias("users")
    )


def count_total_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users of either table, whatever their time."""
    return retention.user_counts(registered(spark, folder), app_loaded(spark, folder)).select(F.col("all_users").alias("users"))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each JSON-object line's timestamp text and the UTC time it gives (null when malformed)."""
    raw = read_raw_events(spark, folder)
    return raw.select("line_id", "timestamp", event_time("timestamp").alias("time"))


def derive_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed times with their UTC dates."""
    return parse_event_time(spark, folder).withColumn("date", periods.utc_date("time"))


def _keyed(spark: SparkSession, folder: str, fn, name: str) -> DataFrame:
    both = tables.combine_tables(registered(spark, folder), app_loaded(spark, folder))
    return both.select("table", "initiator_id", "time", fn(periods.utc_date("time")).alias(name))


def this_week_key(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, periods.this_week_key, "week_key")


def next_week_key(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, periods.next_week_key, "next_week_key")


def this_month_key(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, periods.this_month_key, "month_key")


def next_month_key(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, periods.next_month_key, "next_month_key")


def this_year_key(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, periods.this_year_key, "year_key")


def next_year_key(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, periods.next_year_key, "next_year_key")


def period_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row with its (this, next) calendar period starts for week, month and year."""
    both = tables.combine_tables(registered(spark, folder), app_loaded(spark, folder))
    d = periods.utc_date("time")
    cols = []
    for p in periods.PERIODS:
        this, nxt = periods.period_keys(p)
        cols += [this(d).alias(f"{p}_start"), nxt(d).alias(f"next_{p}_start")]
    return both.select("table", "initiator_id", "time", *cols)


def split_events(spark: SparkSession, folder: str) -> DataFrame:
    """The log split into the two tables' rows (not written), stacked with a table column."""
    return events.stacked_tables(events.stored_event_rows(event_log(spark, folder)))


def cluster_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """App loads rebalanced by date, as they are laid out before a partitioned write."""
    return tables.cluster_by_date(app_loaded(spark, folder), tables.DEFAULT_PARTITIONS)
