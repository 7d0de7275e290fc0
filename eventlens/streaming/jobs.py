"""Streaming versions of the ingest and of the log reports.

The source is the landing log as it arrives: files of event_log rows
(``line_id, source_file, line_no, arrived_at, line``) read with their fixed
schema, a bounded number of files per micro-batch, oldest first. Every job
keeps its progress in a checkpoint folder and can be stopped and restarted
without losing or doubling input.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import parse_lines
from eventlens.operators.events import stored_event_rows, tables_from_rows
from eventlens.operators.quality import first_failure
from eventlens.operators.retention import period_key
from eventlens.functions.periods import utc_date
from eventlens.sources import snapshots
from eventlens.sources.commit import _Fs, publish_batch, stage_batch, stream_batch_key
from eventlens.sources.schemas import EVENT_ATTRIBUTE, EVENT_LOG_SCHEMA, conform_event_table
from eventlens.sources.tables import batch_size, path_exists, register_table, table_path

EVENTS = tuple(EVENT_ATTRIBUTE)
DEDUPE_MEMORY = dt.timedelta(days=4)


def read_landing_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream landing files of event_log rows, oldest file first, with the fixed schema.

    A micro-batch takes ``files_per_trigger`` files, or more where very many lie
    in the folder (see :func:`~eventlens.sources.tables.batch_size`).
    """
    landed = len(_Fs(spark, landing).children(landing))
    return (
        spark.readStream.schema(EVENT_LOG_SCHEMA)
        .option("maxFilesPerTrigger", batch_size(files_per_trigger, landed))
        .option("latestFirst", "false")
        .parquet(landing)
    )


@contextmanager
def _files_looked_up_in_few_tasks(spark: SparkSession):
    """Spark looks up each of a batch's files in a task of its own, unless told to share them among fewer tasks."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(min(int(previous), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _run(writer, available_now: bool, timeout_s: float | None, state_partitions: int | None = None):
    """Start a query; with ``available_now`` process what has landed and stop.

    ``state_partitions`` fixes the number of state-store partitions of a new
    stateful query (Spark keeps the number in the checkpoint for restarts);
    by default the session's shuffle partition count is used.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    # Without this, Spark runs empty batches for ever to look for expired state, and never stops.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    spark = SparkSession.getActiveSession()
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query = writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    if available_now:
        with _files_looked_up_in_few_tasks(spark):
            finished = query.awaitTermination(timeout_s)
        if finished is False:
            query.stop()
            raise TimeoutError(f"the stream had not processed all input after {timeout_s} seconds; a restart goes on from its checkpoint")
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_ingest(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    database: str | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Keep ``registered`` and ``app_loaded`` under ``root`` current from a landing stream.

    Each micro-batch parses its lines once as the batch ingest does, stages
    both tables and the quarantined lines (``<root>/bad_lines``, with their
    first failing reason) and publishes them together by atomic renames keyed
    by the batch id (see :mod:`eventlens.sources.commit`), so a batch Spark
    runs again after a failure adds nothing twice. With ``database`` the
    tables are kept registered in the catalog.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        key = stream_batch_key(spark, checkpoint, batch_id)
        places = ["line_id", "source_file", "line_no"]
        parsed = parse_lines(batch, keep=[*places, "line"]).withColumn("reason", first_failure())
        # only lines to set aside keep their text
        text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        rows = parsed.select(*places, "reason", text, "channel", "device_type", "event", "time", "initiator_id", "date").persist()
        try:
            rows.count()  # parses the lines, before the three tables are written side by side
            frames = {event: conform_event_table(part, event) for event, part in tables_from_rows(rows).items()}
            frames["bad_lines"] = rows.where("reason is not null").select(*places, "reason", "line")
            stage_batch(spark, root, key, frames, [])
        finally:
            rows.unpersist()
        publish_batch(spark, root, key)
        if database:
            for event in EVENTS:
                name = f"{database}.{event}"
                if spark.catalog.tableExists(name):
                    spark.catalog.recoverPartitions(name)
                    spark.catalog.refreshTable(name)
                elif path_exists(spark, table_path(root, event)):
                    register_table(spark, name, table_path(root, event), event)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout_s)


def _first_deliveries(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """``line_id, digest, arrived_at`` of the lines to keep, in order of arrival.

    A text's deliveries are first reduced to one for each time of arrival, so a
    text that very many lines share is a short list.
    """
    row = F.min(F.struct("source_file", "line_no", "line_id"))["line_id"].alias("line_id")
    arrivals = batch.groupBy("digest", "arrived_at").agg(row)
    texts = arrivals.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("arrived_at", "line_id"))).alias("seen"))
    if known is None:
        texts = texts.withColumn("last", F.lit(None).cast("timestamp"))
    else:
        texts = texts.join(known.groupBy("digest").agg(F.max("arrived_at").alias("last")), "digest", "left")
    memory = DEDUPE_MEMORY // dt.timedelta(microseconds=1)

    def keep(held, delivery):
        arrived = delivery["arrived_at"]
        old = F.coalesce(F.unix_micros(arrived) - F.unix_micros(held["last"]) <= memory, F.lit(False))
        return F.when(old, held).otherwise(F.struct(arrived.alias("last"), F.array_append(held["kept"], delivery).alias("kept")))

    none = F.filter("seen", lambda _: F.lit(False))
    kept = F.aggregate("seen", F.struct("last", none.alias("kept")), keep)["kept"]
    return texts.select("digest", F.explode(kept).alias("kept")).select("kept.line_id", "digest", "kept.arrived_at")


def stream_dedupe(
    spark: SparkSession, stream: DataFrame, output: str, checkpoint: str, available_now: bool = True, timeout_s: float | None = None
):
    """Drop re-delivered lines, remembering each line text for four days of arrival time.

    Files may land in any order: nothing is dropped for being late. The memory is
    a table of kept texts' SHA-256 digests by date of arrival, of which a batch
    reads only the dates within its reach; the clock plays no part, so neither a
    pause nor a backfill changes the result. Kept lines and their digests are
    published together with the batch's number, so a batch that Spark runs again
    adds nothing twice. Read them with :func:`deduped_lines`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name, _, number = stream_batch_key(spark, checkpoint, batch_id).rpartition("-")
        snapshot = snapshots.current(spark, output)
        if snapshot.progress.get(name, -1) >= int(number):
            return
        lines = batch.withColumns({"digest": F.unhex(F.sha2("line", 256)), "date": utc_date("arrived_at")}).persist()
        try:
            first = lines.agg(F.min("date")).first()[0]
            if first is None:
                return
            known = None
            if "digests" in snapshot.tables:
                reach = snapshots.part_name(first - DEDUPE_MEMORY)
                known = snapshots.read(spark, output, "digests", snapshot, [day for day in snapshot.tables["digests"] if day >= reach])
            key = snapshots.new_key("deduped")
            digests = _first_deliveries(lines, known).withColumn("date", utc_date("arrived_at"))
            record = snapshots.write_parts(digests, output, "digests", key)
            schemas = {"digests": digests.schema.jsonValue(), "kept": lines.drop("digest").schema.jsonValue()}
            chosen = snapshots.read(spark, output, "digests", snapshots.Snapshot(0, {"digests": record}, schemas))
            kept = snapshots.write_parts(lines.drop("digest").join(chosen.select("line_id"), "line_id", "left_semi"), output, "kept", key)
        finally:
            lines.unpersist()
        changed = {"digests": snapshots.added(snapshot, "digests", record), "kept": snapshots.added(snapshot, "kept", kept)}
        snapshots.publish(spark, output, snapshot, changed, schemas, progress={name: int(number)})

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout_s)


def deduped_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines that :func:`stream_dedupe` has kept so far."""
    snapshot = snapshots.current(spark, output)
    if "kept" not in snapshot.schemas:
        return spark.createDataFrame([], EVENT_LOG_SCHEMA)
    return snapshots.read(spark, output, "kept", snapshot).select(*EVENT_LOG_SCHEMA.names)


LOADS_SCHEMA = "line_id bigint, source_file string, arrived_at timestamp, initiator_id bigint, time timestamp, date date, status string"


def stream_watermarked_loads(
    spark: SparkSession,
    stream: DataFrame,
    output: str,
    checkpoint: str,
    delay: dt.timedelta = dt.timedelta(days=1),
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Keep app loads newer than an event-time watermark; late ones go to a side output.

    Files count in order of (arrived_at, source_file). Before each file the
    watermark is the largest load time of all earlier files minus ``delay``;
    a load at or before it is late. The result does not depend on how many
    files a micro-batch takes. Each batch publishes, together and exactly
    once, its loads to ``<output>/loads`` with a ``status`` of ``kept`` or
    ``late`` (the side output) and its running largest load time to
    ``<output>/max_time``, from which later batches take their watermark, so
    a restart sees the same watermarks.
    """

    base = output.rstrip("/")
    max_path = f"{base}/max_time"
    record_schema = "stream string, batch_id bigint, max_time timestamp"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        key = stream_batch_key(spark, checkpoint, batch_id)
        own, high = key.rpartition("-")[0], None
        if path_exists(spark, max_path):
            records = spark.read.schema(record_schema).parquet(max_path)
            high = records.where((F.col("stream") == own) & (F.col("batch_id") < batch_id)).agg(F.max("max_time")).first()[0]
        parsed = parse_lines(batch, keep=["line_id", "source_file", "arrived_at"])
        loads = parsed.where(
            F.col("is_object") & (F.col("event") == "app_loaded") & F.col("initiator_id").isNotNull() & F.col("time").isNotNull()
        ).select("line_id", "source_file", "arrived_at", "initiator_id", "time", "date").persist()
        try:
            # Watermark per file: the files are metadata, one row each,
            # so their arrival order and maxima are resolved on the driver.
            files = batch.groupBy("source_file").agg(F.max("arrived_at").alias("arrived")).join(
                loads.groupBy("source_file").agg(F.max("time").alias("file_max")), "source_file", "left"
            )
            marks = []
            for f in sorted(files.collect(), key=lambda r: (r.arrived, r.source_file)):
                marks.append((f.source_file, None if high is None else high - delay))
                if f.file_max is not None:
                    high = f.file_max if high is None else max(high, f.file_max)
            wm = spark.createDataFrame(marks, "source_file string, watermark timestamp")
            late = F.coalesce(F.col("time") <= F.col("watermark"), F.lit(False))
            rows = loads.join(F.broadcast(wm), "source_file", "left").select(
                "line_id", "source_file", "arrived_at", "initiator_id", "time",
                F.when(late, "late").otherwise("kept").alias("status"), "date",
            )
            record = spark.createDataFrame([(own, batch_id, high)], record_schema)
            stage_batch(spark, base, key, {"loads": rows, "max_time": record}, [])
        finally:
            loads.unpersist()
        publish_batch(spark, base, key)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout_s)


def watermarked_loads(spark: SparkSession, output: str, status: str = "kept") -> DataFrame:
    """Loads a :func:`stream_watermarked_loads` run kept (or, with ``status="late"``, dropped)."""
    path = f"{output.rstrip('/')}/loads"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOADS_SCHEMA)
    return spark.read.schema(LOADS_SCHEMA).parquet(path).where(F.col("status") == status)


def daily_loads_from_kept(spark: SparkSession, output: str) -> DataFrame:
    """Per UTC date of the kept loads: loads and distinct users."""
    kept = watermarked_loads(spark, output, "kept")
    per_user = kept.groupBy("date", "initiator_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("date").agg(F.sum("_n").alias("loads"), F.count(F.lit(1)).alias("users"))


def stream_retention_state(
    spark: SparkSession,
    stream: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    timeout_s: float | None = None,
    state_partitions: int | None = None,
):
    """Carry per-user weekly matching state across micro-batches.

    For each (user, week key) the stream keeps whether a registration points
    at that week and whether a load falls in it, in Spark's state store; each
    batch appends the keys that changed to ``<output>/keys`` exactly once. A user is retained once
    some key has both flags, whichever side arrived first. Nothing is dropped
    for lateness, so state is not expired.
    """
    parsed = stored_event_rows(stream).where(F.col("initiator_id").isNotNull())
    is_reg = F.col("event") == "registered"
    d = F.col("date")
    key = F.when(F.col("time").isNotNull(), F.when(is_reg, period_key("week", d, True)).otherwise(period_key("week", d, False)))
    keyed = parsed.select("initiator_id", key.alias("key"), is_reg.alias("is_reg"))
    state = keyed.groupBy("initiator_id", "key").agg(F.bool_or("is_reg").alias("r"), F.bool_or(~F.col("is_reg")).alias("l"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        key = stream_batch_key(spark, checkpoint, batch_id)
        stage_batch(spark, output, key, {"keys": batch.withColumn("batch_id", F.lit(batch_id))}, [])
        publish_batch(spark, output, key)

    writer = state.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout_s, state_partitions)


def retention_from_state(spark: SparkSession, output: str) -> DataFrame:
    """Weekly retention from the keys a :func:`stream_retention_state` run wrote."""
    from eventlens.functions.metrics import pct_half_up

    path = f"{output.rstrip('/')}/keys"
    if not path_exists(spark, path):
        keys = spark.createDataFrame([], "initiator_id bigint, key int, r boolean, l boolean")
    else:
        keys = spark.read.schema("initiator_id bigint, key int, r boolean, l boolean").parquet(path)
    per_user = keys.groupBy("initiator_id").agg(
        F.coalesce(F.bool_or(F.col("r") & F.col("l") & F.col("key").isNotNull()), F.lit(False)).alias("hit")
    )
    counts = per_user.agg(F.count(F.lit(1)).alias("total"), F.count_if("hit").alias("target"))
    return counts.select(F.lit("week").alias("period"), "target", "total", pct_half_up("target", "total").alias("metric_pct"))
