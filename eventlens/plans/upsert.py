"""A per-user summary table kept current by upserting batches of events.

The summary holds one row per user: registrations, first_registration, loads,
first_load, last_load and active_days (distinct load dates). Counts, minima
and maxima merge directly; distinct load dates need the (user, date) pairs, so
a companion table of those pairs is kept beside the summary.

Each upsert writes a complete new version of the summary and the pairs that it
adds under ``root``, then appends one row to the version record
``<root>/_versions``; readers use the newest recorded version, and the pairs of
all recorded ones. A batch that fails before its record is written
leaves the table exactly as it was, and a user's row is replaced, never
doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.activity import SUMMARY_COLUMNS
from eventlens.session import fresh_dir
from eventlens.sources.tables import path_exists

SUMMARY_SCHEMA = (
    "initiator_id bigint, registrations bigint, first_registration timestamp, loads bigint, "
    "first_load timestamp, last_load timestamp, active_days bigint"
)
DAYS_SCHEMA = "initiator_id bigint, date date"
VERSIONS_SCHEMA = "seq bigint, name string"


def _versions_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """(sequence number, folder name) of the newest committed version; (0, None) if none."""
    path = _versions_path(root)
    if not path_exists(spark, path):
        return 0, None
    last = spark.read.schema(VERSIONS_SCHEMA).parquet(path).orderBy(F.col("seq").desc()).limit(1).collect()
    return (last[0].seq, last[0].name) if last else (0, None)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The current summary table (empty before the first upsert)."""
    _, name = current_version(spark, root)
    if name is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{root.rstrip('/')}/summary/{name}")


def _new_days(spark: SparkSession, root: str, batch_days: DataFrame) -> DataFrame:
    """The batch's (user, date) pairs that no recorded version holds.

    Only the batch's dates are compared. Their list is in the filter of the scan, which so skips files of other dates.
    """
    pairs, path = batch_days.distinct(), _versions_path(root)
    if not path_exists(spark, path):
        return pairs
    folders = [f"{root.rstrip('/')}/user_days/{row.name}" for row in spark.read.schema(VERSIONS_SCHEMA).parquet(path).collect()]
    dates = [F.lit(row.day).cast("date") for row in batch_days.select(F.col("date").cast("string").alias("day")).distinct().collect()]
    known = spark.read.schema(DAYS_SCHEMA).parquet(*folders).where(F.col("date").isin(dates))
    return pairs.join(known, ["initiator_id", "date"], "left_anti")


def batch_profile(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Per-user partial summary of one batch (no active_days)."""
    regs = registered.where(F.col("initiator_id").isNotNull()).select(
        "initiator_id", F.lit(True).alias("is_reg"), "time"
    )
    loads = app_loaded.where(F.col("initiator_id").isNotNull()).select("initiator_id", F.lit(False).alias("is_reg"), "time")
    rows = regs.unionByName(loads)
    return rows.groupBy("initiator_id").agg(
        F.count_if("is_reg").alias("registrations"),
        F.min(F.when(F.col("is_reg"), F.col("time"))).alias("first_registration"),
        F.count_if(~F.col("is_reg")).alias("loads"),
        F.min(F.when(~F.col("is_reg"), F.col("time"))).alias("first_load"),
        F.max(F.when(~F.col("is_reg"), F.col("time"))).alias("last_load"),
    )


def upsert_user_summary(spark: SparkSession, root: str, registered: DataFrame, app_loaded: DataFrame, num_partitions: int | None = None) -> int:
    """Upsert one batch of registered and app_loaded rows; returns the new version number.

    New users are inserted, existing users updated, in a new version of the
    table; the whole batch becomes visible at once when its version is recorded.
    """
    seq, _ = current_version(spark, root)
    summary = read_summary(spark, root)
    batch_days = app_loaded.where(F.col("initiator_id").isNotNull() & F.col("date").isNotNull()).select("initiator_id", "date")
    profile = batch_profile(registered, app_loaded)
    merged = summary.alias("s").join(profile.alias("b"), "initiator_id", "full_outer").select(
        "initiator_id",
        (F.coalesce("s.registrations", F.lit(0)) + F.coalesce("b.registrations", F.lit(0))).alias("registrations"),
        F.least("s.first_registration", "b.first_registration").alias("first_registration"),
        (F.coalesce("s.loads", F.lit(0)) + F.coalesce("b.loads", F.lit(0))).alias("loads"),
        F.least("s.first_load", "b.first_load").alias("first_load"),
        F.greatest("s.last_load", "b.last_load").alias("last_load"),
        F.coalesce("s.active_days", F.lit(0)).alias("former_days"),
    )
    version = f"{seq + 1:010d}-{uuid.uuid4().hex[:8]}"
    base = root.rstrip("/")
    days_path = f"{base}/user_days/{version}"
    _new_days(spark, root, batch_days).write.mode("errorifexists").parquet(days_path)
    stored_days = spark.read.schema(DAYS_SCHEMA).parquet(days_path)
    active = stored_days.groupBy("initiator_id").agg(F.count(F.lit(1)).alias("new_days"))
    out = merged.join(active, "initiator_id", "left").select(
        *SUMMARY_COLUMNS[:-1], (F.col("former_days") + F.coalesce("new_days", F.lit(0))).alias("active_days")
    )
    if num_partitions:
        out = out.repartition(num_partitions, "initiator_id")
    out.sortWithinPartitions("initiator_id").write.mode("errorifexists").parquet(f"{base}/summary/{version}")
    record = spark.createDataFrame([(seq + 1, version)], VERSIONS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_versions_path(root))
    return seq + 1


def upsert_user_summary_job(spark: SparkSession, folder: str, files_per_batch: int = 40) -> DataFrame:
    """Build the summary from the stored tables, then upsert the raw log's rows file batch by file batch."""
    from eventlens.plans.ingest import parsed_batches
    from eventlens.plans.reports import app_loaded, event_log, registered

    root = fresh_dir(spark, "summary")
    upsert_user_summary(spark, root, registered(spark, folder), app_loaded(spark, folder))
    log = event_log(spark, folder)
    # The file list is metadata (one row per landing file).
    files = [r.source_file for r in log.groupBy("source_file").agg(F.max("arrived_at").alias("a")).orderBy("a", "source_file").collect()]
    with parsed_batches(log, files, files_per_batch) as batches:
        for _, tables in batches:
            upsert_user_summary(spark, root, tables["registered"], tables["app_loaded"])
    return read_summary(spark, root)
