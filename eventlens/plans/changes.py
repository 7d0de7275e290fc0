"""Jobs that change stored event tables while others read them.

Each publishes one snapshot (see :mod:`eventlens.sources.snapshots`), so its
tables change together or, if it is stopped, not at all, and repeating it is
safe. Read the tables with :func:`read_tables`.

* :func:`ingest_incremental_files` - append landing files, each exactly once;
* :func:`recover_rejected_events` - add events that the strict ingest lost;
* :func:`erase_users` - remove all rows and raw lines of listed users;
* :func:`withdraw_landing_files` - take back exactly the rows that faulty files brought;
* :func:`compact_tables` - merge each date's small files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import parse_lines
from eventlens.functions.periods import utc_date
from eventlens.operators.events import filter_event_type, rejected_events, stored_event_rows, tables_from_rows
from eventlens.plans.ingest import numbered_batches
from eventlens.plans.reports import event_log
from eventlens.session import fresh_dir
from eventlens.sources import snapshots
from eventlens.sources.commit import _Fs
from eventlens.sources.schemas import EVENT_ATTRIBUTE, conform_event_table, table_columns, table_schema
from eventlens.sources.tables import combine_tables

SCHEMAS = {event: table_schema(event) for event in EVENT_ATTRIBUTE}
LANDED, WITHDRAWN, RECOVERED, RAW_LOG = "landing_files", "withdrawn_files", "recovered_events", "event_log"
TARGET_BYTES = 128 << 20
SHORT_LIST = 1_000_000


def read_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both event tables of the snapshot in force, stacked, with a ``table`` column."""
    snapshot = snapshots.current(spark, root)
    return combine_tables(*(snapshots.read(spark, root, event, snapshot) for event in EVENT_ATTRIBUTE))


def _schemas(**frames: DataFrame) -> dict[str, dict]:
    return {name: schema.jsonValue() for name, schema in SCHEMAS.items()} | {name: frame.schema.jsonValue() for name, frame in frames.items()}


def ingest_incremental_files(spark: SparkSession, event_log: DataFrame, root: str, files_per_batch: int = 16, max_batches: int | None = None) -> int:
    """Append landing files in order of (arrived_at, source_file), each exactly once.

    A batch of files is published with its rows of both tables and the names of
    its files, so a file is in both tables or in neither. Files of earlier runs
    are skipped. The rows of all batches are parsed and written at once, each batch's
    to folders of its own, and the batches are then published one by one. A long
    backlog is taken in larger batches than ``files_per_batch``. ``max_batches``
    bounds a run (the next one goes on). Returns the number of batches.
    """
    if files_per_batch < 1:
        raise ValueError("files_per_batch must be at least 1")
    snapshot = snapshots.current(spark, root)
    files = event_log.groupBy("source_file").agg(F.max("arrived_at").alias("arrived_at"))
    if LANDED in snapshot.tables:
        files = files.join(snapshots.read(spark, root, LANDED, snapshot), "source_file", "left_anti")
    # The names are metadata: one row for each landing file that is still to do.
    order = [row.source_file for row in files.orderBy("arrived_at", "source_file").select("source_file").collect()]
    batches, rows = numbered_batches(event_log, order, files_per_batch, max_batches)
    if not batches:
        return 0
    key, schema = snapshots.new_key("landed"), "source_file string, batch int"
    names = spark.createDataFrame([(name, number) for number, batch in enumerate(batches) for name in batch], schema).coalesce(1)
    written = {LANDED: snapshots.write_batches(names, root, LANDED, key)}
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for event in EVENT_ATTRIBUTE:
            part = filter_event_type(rows, event).select("batch", *table_columns(event))
            written[event] = snapshots.write_batches(part, root, event, key)
    finally:
        rows.unpersist()
    schemas = _schemas(**{LANDED: names.select("source_file")})
    for number, batch in enumerate(batches):
        changed = {name: snapshots.added(snapshot, name, parts.get(number, {})) for name, parts in written.items()}
        snapshot = snapshots.publish(spark, root, snapshot, changed, schemas, {"landed": len(batch)})
    return len(batches)


def recover_rejected_events(spark: SparkSession, root: str, event_log: DataFrame) -> DataFrame:
    """Add the events that the strict ingest lost to the tables under ``root``; all recovered so far are returned.

    A row that the ingest stored for such a line without a time is replaced.
    Recovered lines are recorded by ``line_id`` with the same snapshot, so
    running the job again adds none twice.
    """
    snapshot = snapshots.adopt(spark, root, SCHEMAS)
    found, key = rejected_events(event_log), snapshots.new_key("recovered")
    if RECOVERED in snapshot.tables:
        found = found.join(snapshots.read(spark, root, RECOVERED, snapshot), "line_id", "left_anti")
    record = snapshots.write_parts(found, root, RECOVERED, key)
    if record or RECOVERED not in snapshot.schemas:
        # the record's files, written above, serve the steps below: the log is parsed once
        draft = snapshots.Snapshot(0, {RECOVERED: record}, _schemas(**{RECOVERED: found}))
        new = snapshots.read(spark, root, RECOVERED, draft)
        changed, undated = {RECOVERED: snapshots.added(snapshot, RECOVERED, record)}, snapshots.part_name(None)
        for event in EVENT_ATTRIBUTE:
            rows = new.where(F.col("event") == event)
            parts = snapshots.added(snapshot, event, snapshots.write_parts(conform_event_table(rows, event), root, event, key))
            replaced = rows.where("stored_without_time").withColumns({"time": F.lit(None).cast("timestamp"), "date": F.lit(None).cast("date")})
            left = snapshots.read(spark, root, event, snapshot, [undated]).exceptAll(conform_event_table(replaced, event))
            changed[event] = parts | {undated: []} | snapshots.write_parts(left, root, event, f"{key}-undated")
        snapshots.publish(spark, root, snapshot, changed, draft.schemas, {"recovered": new.count()})
    return snapshots.read(spark, root, RECOVERED)


def store_raw_log(spark: SparkSession, root: str, log: DataFrame) -> None:
    """Keep the raw log beside the event tables, by UTC date of arrival."""
    dated = log.withColumn("date", utc_date("arrived_at"))
    parts = snapshots.write_parts(dated, root, RAW_LOG, snapshots.new_key("log"))
    snapshots.publish(spark, root, snapshots.adopt(spark, root, SCHEMAS), {RAW_LOG: parts}, _schemas(**{RAW_LOG: dated}))


def _with_users(rows: DataFrame) -> DataFrame:
    """Rows in one struct beside their user, whom a raw line names inside its text."""
    whole = F.struct(*rows.columns).alias("row")
    if "initiator_id" in rows.columns:
        return rows.select(whole, "initiator_id")
    return parse_lines(rows.select(whole, "line"), keep=["row"]).select("row", "initiator_id")


def erase_users(spark: SparkSession, root: str, users: DataFrame) -> dict[str, int]:
    """Remove every row and raw line of the listed users (``initiator_id``); how many each table lost.

    Only dates that hold such rows are written again, and all tables change in
    one step, so a stopped run has erased nothing and is simply repeated. The
    counts are kept in the snapshot's note. The former files stay on disk until
    the folders that :func:`~eventlens.sources.snapshots.superseded_folders`
    lists are deleted.
    """
    snapshot, key = snapshots.adopt(spark, root, SCHEMAS), snapshots.new_key("erased")
    listed = users.select(F.col("initiator_id").cast("long").alias("initiator_id")).where("initiator_id is not null").distinct().persist()
    changed, lost = {}, {}
    try:
        # A list of some MB goes to every task, which then rewrites stored files without a shuffle.
        short = listed.count() <= SHORT_LIST
        sought = F.broadcast(listed) if short else listed
        for name in snapshot.tables:
            rows = snapshots.read(spark, root, name, snapshot)
            if not {"initiator_id", "line"} & set(rows.columns):
                continue
            dated = _with_users(rows).select("row.date", "initiator_id")
            hit = dated.join(sought, "initiator_id", "left_semi").groupBy("date").count().collect()
            lost[name] = sum(row["count"] for row in hit)
            touched = [snapshots.part_name(row.date) for row in hit]
            if touched:
                left = _with_users(snapshots.read(spark, root, name, snapshot, touched)).join(sought, "initiator_id", "left_anti")
                changed[name] = {part: [] for part in touched} | snapshots.write_parts(left.select("row.*"), root, name, key, clustered=short)
    finally:
        listed.unpersist()
    if changed:
        snapshots.publish(spark, root, snapshot, changed, note={"erased": lost})
    return lost


def withdraw_landing_files(spark: SparkSession, root: str, event_log: DataFrame, prefix: str) -> int:
    """Remove what the landing files whose ``source_file`` starts with ``prefix`` brought in; how many files.

    A row that these files brought k times goes k times: equal rows of other
    files stay. Only dates with such rows are written again, in one step with the
    record of the files, so repeating the job removes nothing more. Where files
    are ingested one after another, those not yet ingested are left out.
    """
    snapshot, key = snapshots.adopt(spark, root, SCHEMAS), snapshots.new_key("withdrawn")
    files = event_log.where(F.col("source_file").startswith(prefix)).select("source_file").distinct()
    for name, how in ((LANDED, "left_semi"), (WITHDRAWN, "left_anti")):
        if name in snapshot.tables:
            files = files.join(snapshots.read(spark, root, name, snapshot), "source_file", how)
    record = snapshots.write_parts(files.coalesce(1), root, WITHDRAWN, key)
    files = snapshots.read(spark, root, WITHDRAWN, snapshots.Snapshot(0, {WITHDRAWN: record}, _schemas(**{WITHDRAWN: files})))
    count = files.count()
    if not count:
        return 0
    changed = {WITHDRAWN: snapshots.added(snapshot, WITHDRAWN, record)}
    lines = event_log.where(F.col("source_file").startswith(prefix)).join(files, "source_file", "left_semi")
    rows = stored_event_rows(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for event, part in tables_from_rows(rows).items():
            brought = conform_event_table(part, event)
            touched = [snapshots.part_name(row.date) for row in brought.select("date").distinct().collect()]
            if touched:
                left = snapshots.read(spark, root, event, snapshot, touched).exceptAll(brought)
                changed[event] = {day: [] for day in touched} | snapshots.write_parts(left, root, event, key)
        snapshots.publish(spark, root, snapshot, changed, _schemas(**{WITHDRAWN: files}), {"withdrawn": count})
    finally:
        rows.unpersist()
    return count


def compact_tables(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> dict[str, int]:
    """Merge the files of each date towards ``target_bytes``; how many dates of each table were written again.

    A date smaller than that ends as one file, a larger one as files of about
    that size. Dates that have no more files than this keep them.
    """
    snapshot, key, fs = snapshots.adopt(spark, root, SCHEMAS), snapshots.new_key("compacted"), _Fs(spark, root)
    changed = {}
    for name, parts in snapshot.tables.items():
        places, task, filled = [], 0, 0
        for part, folders in parts.items():
            if part == snapshots.WHOLE:
                continue
            listed = (status for folder in folders for status in fs.fs.listStatus(fs.path(f"{root}/{folder}")))
            sizes = [status.getLen() for status in listed if status.getPath().getName()[0] not in "_."]
            wanted = max(1, round(sum(sizes) / target_bytes))
            if len(sizes) <= wanted:
                continue
            # small dates share a task, which writes one file for each; a large date has tasks of its own
            if filled and filled + sum(sizes) > target_bytes:
                task, filled = task + 1, 0
            places.append((part, task, wanted))
            task, filled = (task + wanted, 0) if wanted > 1 else (task, filled + sum(sizes))
        if places:
            rows = snapshots.read(spark, root, name, snapshot, [part for part, _, _ in places])
            place = spark.createDataFrame(places, "part string, task int, files int")
            part = F.concat(F.lit("date="), F.coalesce(F.col("date").cast("string"), F.lit(snapshots.part_name(None)[5:])))
            number = (F.col("task") + F.pmod(F.xxhash64(*rows.columns), F.col("files"))).cast("int")
            dealt = rows.withColumn("part", part).join(place, "part").repartitionById(task + 1, number).select(*rows.columns)
            changed[name] = snapshots.write_parts(dealt, root, name, key, clustered=True)
    if changed:
        snapshots.publish(spark, root, snapshot, changed, note={"compacted": {name: len(parts) for name, parts in changed.items()}})
    return {name: len(parts) for name, parts in changed.items()}


# Jobs over a folder holding event_log.parquet, each with a new root under the shared folder.


def ingest_incremental_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the log's landing files in arrival order; both tables read back."""
    root = fresh_dir(spark, "incremental")
    ingest_incremental_files(spark, event_log(spark, folder), root)
    return read_tables(spark, root)


def compact_event_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log a few files at a time, then merge each date's files; both tables read back."""
    root = fresh_dir(spark, "compacted")
    ingest_incremental_files(spark, event_log(spark, folder), root, files_per_batch=8)
    compact_tables(spark, root)
    return read_tables(spark, root)


def recover_rejected_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log strictly, then add what that lost; the recovered events."""
    from eventlens.plans.ingest import ingest_event_log, new_database_name

    root, log = fresh_dir(spark, "recovered"), event_log(spark, folder)
    ingest_event_log(spark, log, root, new_database_name("recovered"))
    return recover_rejected_events(spark, root, log).drop("stored_without_time")


def withdraw_landing_files_job(spark: SparkSession, folder: str, prefix: str = "/landing/client-events/2024-12-24/") -> DataFrame:
    """Ingest the log, then take back the files under ``prefix``; both tables read back."""
    from eventlens.plans.ingest import ingest_event_log, new_database_name

    root, log = fresh_dir(spark, "withdrawn"), event_log(spark, folder)
    ingest_event_log(spark, log, root, new_database_name("withdrawn"))
    withdraw_landing_files(spark, root, log, prefix)
    return read_tables(spark, root)
