"""Ingest jobs: raw JSON-lines events into date-partitioned Parquet tables.

Every variant parses lines with the same rules (see
:mod:`eventlens.functions.parsing`) and stores ``registered`` and
``app_loaded`` rows under one root as ``<root>/<event>/date=.../``. Tables are
registered as external tables in a catalog database, so later jobs can read
them by name with partition pruning.

Variants:

* :func:`ingest_event_log` - write both tables; refuse an existing table, or
  replace each whole table with ``overwrite=True``;
* :func:`ingest_replace_dates` - replace only the date partitions present in
  the new rows, keeping all other dates;
* :func:`merge_event_tables` - merge new rows into stored ones so that every
  distinct row is stored exactly once (idempotent);
* :func:`write_sorted_bucketed_tables` - tables bucketed by user and sorted by
  user and time within buckets, for joins by user without a shuffle.

Jobs that go on changing stored tables are in :mod:`eventlens.plans.changes`.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.events import stored_event_rows, tables_from_rows
from eventlens.session import fresh_dir
from eventlens.sources.schemas import EVENT_ATTRIBUTE, conform_event_table
from eventlens.sources.tables import (
    DEFAULT_PARTITIONS,
    batch_size,
    check_partitions,
    cluster_by_date,
    combine_tables,
    path_exists,
    register_table,
    spread_small_writes,
    table_path,
    write_event_table,
)

EVENTS = tuple(EVENT_ATTRIBUTE)


@contextmanager
def parsed_once(event_log: DataFrame, line_col: str = "line"):
    """Both tables' rows from one scan and one parse of the raw lines.

    The typed rows (six narrow columns, far smaller than the raw text) are
    persisted to memory and local disk while both tables are written, then
    released; a lost cached block is recomputed from its own input split.
    """
    rows = stored_event_rows(event_log, line_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield tables_from_rows(rows)
    finally:
        rows.unpersist()


def numbered_batches(
    event_log: DataFrame, files: list[str], files_per_batch: int, max_batches: int | None = None
) -> tuple[list[list[str]], DataFrame]:
    """Landing files in batches, in the given order, and the parsed rows of them all with their ``batch`` number.

    A batch takes ``files_per_batch`` files, or more of a long backlog
    (see :func:`~eventlens.sources.tables.batch_size`).
    """
    size = batch_size(files_per_batch, len(files))
    batches = [files[start : start + size] for start in range(0, len(files), size)][:max_batches]
    numbers = [(name, number) for number, batch in enumerate(batches) for name in batch]
    places = event_log.sparkSession.createDataFrame(numbers, "source_file string, batch int")
    lines = event_log.join(F.broadcast(places), "source_file")
    return batches, stored_event_rows(lines, keep=("batch",))


@contextmanager
def parsed_batches(event_log: DataFrame, files: list[str], files_per_batch: int, max_batches: int | None = None):
    """Each batch's files and its rows of both tables; lines are read and parsed once for all batches."""
    batches, rows = numbered_batches(event_log, files, files_per_batch, max_batches)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield [(batch, tables_from_rows(rows.where(F.col("batch") == number))) for number, batch in enumerate(batches)]
    finally:
        rows.unpersist()


def ensure_database(spark: SparkSession, database: str, root: str) -> str:
    """Create catalog database ``database`` (stored under ``root``) if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/_catalog'")
    return database


def new_database_name(label: str = "events") -> str:
    """A catalog database name not used before in this session."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def read_tables(spark: SparkSession, database: str) -> DataFrame:
    """Both catalog tables of ``database`` stacked, with a ``table`` column."""
    return combine_tables(spark.table(f"{database}.registered"), spark.table(f"{database}.app_loaded"))


def store_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    database: str,
    overwrite: bool = False,
    num_partitions: int | None = DEFAULT_PARTITIONS,
) -> dict[str, str]:
    """Write each event table to ``<root>/<event>`` and register ``<database>.<event>``.

    Without ``overwrite`` nothing is written when any target already exists,
    so a refused run leaves both earlier tables intact. With ``overwrite``
    each table is replaced whole (static overwrite), including date
    partitions the new rows lack.
    """
    if num_partitions is not None:
        check_partitions(num_partitions)
    ensure_database(spark, database, root)
    if not overwrite:
        taken = [e for e in tables if path_exists(spark, table_path(root, e)) or spark.catalog.tableExists(f"{database}.{e}")]
        if taken:
            raise FileExistsError(f"tables already exist under {root}: {taken}; pass overwrite=True to replace them")
    paths = {}
    for event, rows in tables.items():
        mode = "overwrite" if overwrite else "errorifexists"
        paths[event] = write_event_table(rows, root, event, mode=mode, num_partitions=num_partitions)
        register_table(spark, f"{database}.{event}", paths[event], event)
    return paths


def ingest_event_log(
    spark: SparkSession,
    event_log: DataFrame,
    root: str,
    database: str = "default",
    overwrite: bool = False,
    num_partitions: int | None = DEFAULT_PARTITIONS,
    line_col: str = "line",
) -> dict[str, str]:
    """Parse raw lines and write the ``registered`` and ``app_loaded`` tables.

    ``num_partitions`` (1 to 1000, default 200) is the target number of write
    tasks; rows are rebalanced by date so a busy date can still be split.
    Returns the table paths.
    """
    if num_partitions is not None:
        check_partitions(num_partitions)
    with parsed_once(event_log, line_col) as tables:
        return store_tables(spark, tables, root, database, overwrite, num_partitions)


def write_sorted_bucketed_tables(
    spark: SparkSession,
    event_log: DataFrame,
    root: str,
    database: str,
    buckets: int = 10,
    line_col: str = "line",
) -> dict[str, str]:
    """Ingest into tables partitioned by date, bucketed by user, sorted by user and time.

    Joins and aggregations by user on two such tables with equal bucket
    counts read co-located buckets and need no shuffle.
    """
    if isinstance(buckets, bool) or not isinstance(buckets, int) or buckets < 1:
        raise ValueError(f"buckets must be a positive integer, got {buckets!r}")
    ensure_database(spark, database, root)
    for event in EVENTS:
        name = f"{database}.{event}"
        if spark.catalog.tableExists(name) or path_exists(spark, table_path(root, event)):
            raise FileExistsError(f"table {name} already exists")
    with parsed_once(event_log, line_col) as tables, spread_small_writes(spark):
        return _write_bucketed(tables, root, database, buckets)


def _write_bucketed(tables: dict[str, DataFrame], root: str, database: str, buckets: int) -> dict[str, str]:
    paths = {}
    for event, rows in tables.items():
        name = f"{database}.{event}"
        # one task for each date and bucket, as the writer numbers buckets: its one file is sorted as a whole
        shaped = conform_event_table(rows, event).repartition("date", F.pmod(F.hash("initiator_id"), F.lit(buckets)))
        (
            shaped.write.format("parquet")
            .mode("errorifexists")
            .partitionBy("date")
            .bucketBy(buckets, "initiator_id")
            .sortBy("initiator_id", "time")
            .option("path", table_path(root, event))
            .saveAsTable(name)
        )
        paths[event] = table_path(root, event)
    return paths


def ingest_replace_dates(
    spark: SparkSession,
    event_log: DataFrame,
    database: str,
    num_partitions: int | None = DEFAULT_PARTITIONS,
    line_col: str = "line",
) -> None:
    """Ingest into existing catalog tables, replacing only the dates present in the new rows.

    Dynamic partition overwrite rewrites exactly the touched ``date``
    partitions (a null date counts as one partition) and adds new ones to the
    catalog; all other stored dates stay as they were.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    for event in EVENTS:
        if not spark.catalog.tableExists(f"{database}.{event}"):
            raise ValueError(f"table {database}.{event} does not exist; run the ingest first")
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        with parsed_once(event_log, line_col) as tables, spread_small_writes(spark):
            for event, rows in tables.items():
                shaped = cluster_by_date(conform_event_table(rows, event), num_partitions)
                shaped.write.mode("overwrite").insertInto(f"{database}.{event}")
    finally:
        spark.conf.set(key, previous)


def merge_event_tables(
    spark: SparkSession,
    new_tables: dict[str, DataFrame],
    database: str,
    root: str,
    num_partitions: int | None = DEFAULT_PARTITIONS,
) -> None:
    """Merge new rows into the stored tables so every distinct row is stored once.

    Stored and new rows are unioned and de-duplicated on all five columns
    (nulls equal); the result is first written, unpartitioned, to a staging
    folder under the shared checkpoint folder, then replaces the table by
    date partition, so the table is never read and overwritten by the same
    job. Running it again with the same new rows leaves the tables unchanged.
    """
    for event, new_rows in new_tables.items():
        name = f"{database}.{event}"
        stored = conform_event_table(spark.table(name), event)
        merged = stored.unionByName(conform_event_table(new_rows, event)).distinct()
        staging = fresh_dir(spark, f"merge-{event}")
        merged.write.mode("errorifexists").parquet(staging)
        staged = spark.read.schema(stored.schema).parquet(staging)
        path = write_event_table(staged, root, event, mode="overwrite", num_partitions=num_partitions)
        register_table(spark, name, path, event)


# Jobs over a folder holding event_log.parquet. Each writes to a new root under
# the shared checkpoint folder and returns the stored tables read back.


def _log(spark: SparkSession, folder: str) -> DataFrame:
    from eventlens.plans.reports import event_log

    return event_log(spark, folder)


def ingest_event_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw log into a new root; both tables read back from the catalog."""
    root = fresh_dir(spark, "ingest")
    database = new_database_name("ingest")
    ingest_event_log(spark, _log(spark, folder), root, database)
    return read_tables(spark, database)


def write_sorted_bucketed_tables_job(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """Ingest into bucketed, sorted tables; both catalog tables read back."""
    root = fresh_dir(spark, "bucketed")
    database = new_database_name("bucketed")
    write_sorted_bucketed_tables(spark, _log(spark, folder), root, database, buckets)
    return read_tables(spark, database)


def log_to_weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw log, then compute calendar-week retention from the stored tables."""
    from eventlens.operators.retention import retention

    root = fresh_dir(spark, "log-retention")
    database = new_database_name("logret")
    ingest_event_log(spark, _log(spark, folder), root, database)
    return retention(spark.table(f"{database}.registered"), spark.table(f"{database}.app_loaded"), "week")


def write_bad_log_lines(spark: SparkSession, event_log: DataFrame, path: str) -> DataFrame:
    """Write quarantined raw lines (with their first failing reason) to ``path``; read them back."""
    from eventlens.operators.quality import bad_log_lines

    bad_log_lines(event_log).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def bad_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable raw lines to their own table and return it."""
    return write_bad_log_lines(spark, _log(spark, folder), fresh_dir(spark, "quarantine"))
