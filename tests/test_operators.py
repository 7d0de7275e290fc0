"""Building blocks: schema conformance, event selection, projections and key builders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlens.functions.periods import add_period_key, period_keys
from eventlens.operators import events
from eventlens.sources import schemas
from eventlens.sources.tables import cluster_by_date, register_table, write_event_table

# made up: an id that is no number, a long browser text and a campaign outside ASCII
ROW = ("n/a-17", "2024-02-30T10:00:00.000Z", "Registered ", "tv", "Browser/1.0 " * 250, "", "Frühling ☀ \"50 %\"")


def raw(spark, rows=(ROW,), extra=False):
    cols = list(schemas.RAW_FIELDS) + (["client_version"] if extra else [])
    return spark.createDataFrame([r + (("9",) if extra else ()) for r in rows], ", ".join(f"{c} string" for c in cols))


def test_conform_raw_passes_extra_and_rejects_missing(spark):
    assert tuple(schemas.conform_raw(raw(spark, extra=True)).columns) == schemas.RAW_FIELDS
    with pytest.raises(ValueError):
        schemas.conform_raw(raw(spark).drop("campaign"))


def test_conform_event_table_types_and_order(spark):
    df = spark.createDataFrame([("2", "x", "registered", "organic")], "initiator_id string, extra string, event string, channel string")
    df = df.withColumn("time", F.lit(None).cast("timestamp")).withColumn("date", F.lit(None).cast("date"))
    out = schemas.conform_event_table(df, "registered")
    assert tuple(out.columns) == ("channel", "event", "time", "initiator_id", "date")
    assert out.schema == schemas.table_schema("registered")
    assert out.first().initiator_id == 2
    with pytest.raises(ValueError):
        schemas.conform_event_table(df, "clicked")
    with pytest.raises(ValueError):
        schemas.conform_event_table(df.drop("channel"), "registered")


def test_filter_is_exact_and_projections_order_columns(spark):
    df = spark.createDataFrame(
        [("registered", "c", "d"), ("Registered", "c", "d"), ("registered ", "c", "d"), (None, "c", "d")],
        "event string, channel string, device_type string",
    )
    df = df.withColumn("time", F.lit(None).cast("timestamp")).withColumn("initiator_id", F.lit(1).cast("long")).withColumn(
        "date", F.lit(None).cast("date")
    )
    assert events.filter_event_type(df, "registered").count() == 1
    assert events.project_registered(df).columns == ["channel", "event", "time", "initiator_id", "date"]
    assert events.project_app_loaded(df).columns == ["device_type", "event", "time", "initiator_id", "date"]
    with pytest.raises(ValueError):
        events.project_event_table(df, "clicked")


def test_union_user_ids_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (None,)], "initiator_id long")
    b = spark.createDataFrame([(1,), (2,)], "initiator_id long")
    ids = events.union_user_ids(a, b)
    assert ids.columns == ["initiator_id"] and ids.count() == 5


def test_add_period_key_appends_last(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 22, 22, 22), 1)], "time timestamp, initiator_id long")
    this, nxt = period_keys("week", label=True)
    out = add_period_key(df, nxt)
    assert out.columns[-1] == "join_key" and out.first().join_key == "2021-1"
    this_c, next_c = period_keys("month")
    row = add_period_key(df, next_c).first()
    assert row.join_key == dt.date(2021, 1, 1)
    with pytest.raises(ValueError):
        period_keys("day")


def test_split_events_parses_each_type(spark):
    lines = [
        '{"event":"registered","timestamp":"2024-03-05T10:00:00.000Z","initiator_id":1,"channel":"organic"}',
        '{"event":"app_\\u006coaded","timestamp":"2024-03-05T10:00:00.000Z","initiator_id":1,"device_type":"mobile"}',
        '{"event":"clicked","initiator_id":1}',
    ]
    log = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    tables = events.split_events(log)
    assert tables["registered"].count() == 1
    # The escaped spelling still decodes to app_loaded and must not be skipped.
    assert [r.device_type for r in tables["app_loaded"].collect()] == ["mobile"]
    both = events.tables_from_rows(events.stored_event_rows(log))
    assert {k: v.count() for k, v in both.items()} == {"registered": 1, "app_loaded": 1}


def test_cluster_by_date_validates(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "date date")
    assert cluster_by_date(df, 4).count() == 1
    with pytest.raises(ValueError):
        cluster_by_date(df, 0)


def test_register_existing_files_lists_partitions(spark, tmp_root):
    df = spark.createDataFrame(
        [("organic", "registered", dt.datetime(2024, 1, d), 1, dt.date(2024, 1, d)) for d in (1, 2, 3)],
        schemas.table_schema("registered"),
    )
    path = write_event_table(df, tmp_root, "registered", num_partitions=2)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS ops_test LOCATION '{tmp_root}/catalog'")
    register_table(spark, "ops_test.registered_files", path, "registered")
    assert spark.table("ops_test.registered_files").count() == 3
    assert len(spark.sql("SHOW PARTITIONS ops_test.registered_files").collect()) == 3
    with pytest.raises(Exception):
        write_event_table(df, tmp_root, "registered")


def test_spread_small_writes_restores_the_setting(spark):
    from eventlens.sources.tables import spread_small_writes

    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key, None)
    with spread_small_writes(spark):
        assert spark.conf.get(key) == "1b"
    assert spark.conf.get(key, None) == before


def test_a_written_date_comes_from_one_task(spark, tmp_root):
    days = F.expr("date '2024-01-01' + cast(id % 5 as int)")
    rows = spark.range(0, 400, numPartitions=8).select(
        F.lit("web").alias("device_type"), F.lit("app_loaded").alias("event"), days.cast("timestamp").alias("time"), F.col("id").alias("initiator_id"), days.alias("date")
    )
    path = write_event_table(rows, tmp_root, "app_loaded")
    files = [[f for f in os.listdir(f"{path}/{day}") if f.endswith(".parquet")] for day in os.listdir(path) if day.startswith("date=")]
    assert [len(found) for found in files] == [1] * 5
