"""Readers and writers for the event tables.

Event tables are Parquet, partitioned by ``date`` (rows with a null date go to
the default null partition), optionally registered in the session catalog as
external tables named after the event type.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.schemas import (
    COMBINED_COLUMNS,
    EVENT_ATTRIBUTE,
    EVENT_LOG_SCHEMA,
    check_event,
    conform_event_table,
    table_schema,
)

DEFAULT_PARTITIONS = 200
MAX_PARTITIONS = 1000
BACKLOG_BATCHES = 12


def batch_size(least: int, waiting: int) -> int:
    """How many landing files a batch takes: ``least``, or more when very many are waiting.

    Each batch has a fixed cost (planning, listing, a file for each date), so a
    backlog is taken in at most ``BACKLOG_BATCHES`` batches, however small its files are.
    """
    return max(least, -(-waiting // BACKLOG_BATCHES))


def check_partitions(num_partitions) -> int:
    """Validate the write partition count: an integer from 1 to 1000."""
    if isinstance(num_partitions, bool) or not isinstance(num_partitions, int):
        raise ValueError(f"num_partitions must be an integer, got {num_partitions!r}")
    if not 1 <= num_partitions <= MAX_PARTITIONS:
        raise ValueError(f"num_partitions must be between 1 and {MAX_PARTITIONS}, got {num_partitions}")
    return num_partitions


def table_path(root: str, event: str) -> str:
    return f"{root.rstrip('/')}/{check_event(event)}"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The landing log (one row per received line) with its fixed schema."""
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON-lines landing files as rows of ``line``, ``source_file``, ``arrived_at``.

    ``arrived_at`` is the file's modification time. Each line is one row, in
    the layout the parsers and ingest jobs take.
    """
    return spark.read.format("text").load(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The seven raw fields of every line that is one JSON object, plus ``time`` and ``date``."""
    from eventlens.functions.parsing import parse_lines
    from eventlens.sources.schemas import RAW_FIELDS

    parsed = parse_lines(read_raw_lines(spark, path), keep=[], typed_id=False)
    return parsed.where("is_object").select(*RAW_FIELDS, "time", "date")


def read_event_table(spark: SparkSession, path: str, event: str) -> DataFrame:
    """An event table by path, with its fixed schema (no inference pass).

    ``path`` may be a date-partitioned folder, whose ``date`` comes from the
    folder names, or Parquet files that hold ``date`` as a column.
    """
    return spark.read.schema(table_schema(event)).parquet(path)


def read_registered(spark: SparkSession, path: str) -> DataFrame:
    return read_event_table(spark, path, "registered")


def read_app_loaded(spark: SparkSession, path: str) -> DataFrame:
    return read_event_table(spark, path, "app_loaded")


def read_event_tables_range(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Both tables under ``root`` for dates start..end inclusive, as one frame.

    The date filter is on the partition column, so only partitions inside the
    range are listed and read.
    """
    frames = []
    for event in EVENT_ATTRIBUTE:
        df = read_event_table(spark, table_path(root, event), event)
        df = df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        frames.append(df)
    return combine_tables(*frames)


def combine_tables(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Stack both tables with a ``table`` column; each lacks the other's attribute."""
    reg = registered.select(
        F.lit("registered").alias("table"),
        "channel",
        F.lit(None).cast("string").alias("device_type"),
        "event",
        "time",
        "initiator_id",
        "date",
    )
    app = app_loaded.select(
        F.lit("app_loaded").alias("table"),
        F.lit(None).cast("string").alias("channel"),
        "device_type",
        "event",
        "time",
        "initiator_id",
        "date",
    )
    return reg.unionByName(app).select(*COMBINED_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@contextmanager
def spread_small_writes(spark: SparkSession):
    """Let adaptive execution keep several write tasks for small inputs.

    Partitioned writes of little data over many dates otherwise collapse
    into one task that writes every date's file in turn. Lowering the
    minimum coalesced partition size only matters below the advisory size,
    so large writes are planned exactly as before.
    """
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "1b")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def cluster_by_date(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Group each date's rows into few tasks before a partitioned write.

    A rebalance (rather than a plain hash repartition) lets adaptive execution
    split a busy date over several tasks and merge quiet ones, so no single
    task has to write a whole large day.
    """
    if num_partitions is None:
        return df.hint("rebalance", "date")
    return df.hint("rebalance", check_partitions(num_partitions), "date")


def write_event_table(
    df: DataFrame,
    root: str,
    event: str,
    mode: str = "errorifexists",
    num_partitions: int | None = DEFAULT_PARTITIONS,
    table_name: str | None = None,
    buckets: int | None = None,
) -> str:
    """Write an event table to ``<root>/<event>``, partitioned by date.

    ``mode`` is ``errorifexists`` (refuse an existing table), ``overwrite``
    (replace the whole table, including dates absent from ``df``), or
    ``append``. With ``table_name`` the table is also registered as an
    external catalog table. ``buckets`` additionally buckets rows by user and
    sorts them by user and time within each bucket (needs ``table_name``).
    Returns the table path.
    """
    path = table_path(root, event)
    if mode not in ("errorifexists", "error", "overwrite", "append"):
        raise ValueError(f"unsupported save mode {mode!r}")
    rows = cluster_by_date(conform_event_table(df, event), num_partitions)
    writer = (
        rows.write.mode(mode)
        .format("parquet")
        .option("partitionOverwriteMode", "static")
        .partitionBy("date")
        .option("path", path)
    )
    if buckets is not None:
        if table_name is None:
            raise ValueError("bucketed tables must be catalog tables; pass table_name")
        writer = writer.bucketBy(buckets, "initiator_id").sortBy("initiator_id", "time")
    with spread_small_writes(df.sparkSession):
        if table_name is None:
            writer.save()
        else:
            writer.saveAsTable(table_name)
    return path


def register_table(spark: SparkSession, name: str, path: str, event: str) -> None:
    """(Re)register ``path`` as external catalog table ``name`` and list its partitions."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema(event).fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (date) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
