"""Ingest writers: layout, save modes, validation, incremental runs, merge and upsert."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import ingest, upsert
from eventlens.sources.schemas import table_columns
from eventlens.sources.tables import check_partitions, read_event_table, write_event_table


def log_frame(spark, lines, files=None):
    files = files or ["f0"] * len(lines)
    rows = [
        (i, files[i], i, dt.datetime(2024, 12, 1) + dt.timedelta(hours=int(files[i][1:])), line) for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, arrived_at timestamp, line string")


LINES = [
    '{"event":"registered","timestamp":"2024-12-01T10:00:00.000Z","initiator_id":1,"channel":"organic"}',
    '{"event":"app_loaded","timestamp":"2024-12-09T10:00:00.000Z","initiator_id":1,"device_type":"desktop"}',
    '{"event":"app_loaded","timestamp":"2024-12-09T10:00:00.000Z","initiator_id":1,"device_type":"desktop"}',
    '{"event":"app_loaded","timestamp":"junk","initiator_id":"2"}',
    '{"event":"Registered","timestamp":"2024-12-01T10:00:00.000Z","initiator_id":3}',
    '{"event":"registered ","timestamp":"2024-12-01T10:00:00.000Z","initiator_id":3}',
    "",
    '[{"event":"registered"}]',
    '{"event":"clicked","timestamp":"2024-12-02T10:00:00.000Z","initiator_id":4}',
]


def test_ingest_layout_and_order(spark, tmp_root):
    db = ingest.new_database_name("t")
    ingest.ingest_event_log(spark, log_frame(spark, LINES), tmp_root, db, num_partitions=4)
    reg = spark.table(f"{db}.registered")
    app = spark.table(f"{db}.app_loaded")
    assert tuple(reg.columns) == table_columns("registered")
    assert tuple(app.columns) == table_columns("app_loaded")
    assert reg.count() == 1 and app.count() == 3
    assert app.where(F.col("date").isNull()).count() == 1
    assert os.path.isdir(os.path.join(tmp_root, "app_loaded", "date=__HIVE_DEFAULT_PARTITION__"))
    assert os.path.isdir(os.path.join(tmp_root, "registered", "date=2024-12-01"))
    assert {r.initiator_id for r in app.collect()} == {1, 2}
    by_path = read_event_table(spark, os.path.join(tmp_root, "app_loaded"), "app_loaded")
    assert by_path.count() == 3


def test_second_ingest_refuses_and_keeps_data(spark, tmp_root):
    db = ingest.new_database_name("t")
    ingest.ingest_event_log(spark, log_frame(spark, LINES), tmp_root, db)
    with pytest.raises(FileExistsError):
        ingest.ingest_event_log(spark, log_frame(spark, LINES[:1]), tmp_root, db)
    assert spark.table(f"{db}.app_loaded").count() == 3
    assert spark.table(f"{db}.registered").count() == 1


def test_overwrite_replaces_whole_tables(spark, tmp_root):
    db = ingest.new_database_name("t")
    ingest.ingest_event_log(spark, log_frame(spark, LINES), tmp_root, db)
    newer = ['{"event":"app_loaded","timestamp":"2025-01-05T10:00:00.000Z","initiator_id":9}']
    ingest.ingest_event_log(spark, log_frame(spark, newer), tmp_root, db, overwrite=True)
    rows = spark.table(f"{db}.app_loaded").collect()
    assert [(r.initiator_id, r.date) for r in rows] == [(9, dt.date(2025, 1, 5))]
    assert spark.table(f"{db}.registered").count() == 0
    assert not os.path.isdir(os.path.join(tmp_root, "app_loaded", "date=__HIVE_DEFAULT_PARTITION__"))


def test_replace_dates_keeps_other_dates(spark, tmp_root):
    db = ingest.new_database_name("t")
    ingest.ingest_event_log(spark, log_frame(spark, LINES), tmp_root, db)
    newer = [
        '{"event":"app_loaded","timestamp":"2024-12-09T11:00:00.000Z","initiator_id":8}',
        '{"event":"app_loaded","timestamp":"2024-12-20T11:00:00.000Z","initiator_id":8}',
    ]
    ingest.ingest_replace_dates(spark, log_frame(spark, newer), db)
    got = sorted((r.initiator_id, r.date) for r in spark.table(f"{db}.app_loaded").collect() if r.date)
    assert got == [(8, dt.date(2024, 12, 9)), (8, dt.date(2024, 12, 20))]
    assert spark.table(f"{db}.app_loaded").where(F.col("date").isNull()).count() == 1
    assert spark.table(f"{db}.registered").count() == 1


@pytest.mark.parametrize("bad", [0, 1001, 2.5, True])
def test_partition_count_is_validated(bad):
    with pytest.raises(ValueError):
        check_partitions(bad)


def test_unknown_event_type_raises(spark, tmp_root):
    df = spark.createDataFrame([], "event string")
    with pytest.raises(ValueError):
        write_event_table(df, tmp_root, "clicked")


def test_merge_is_idempotent(spark, tmp_root):
    from eventlens.operators.events import split_events

    db = ingest.new_database_name("t")
    ingest.ingest_event_log(spark, log_frame(spark, LINES), tmp_root, db)
    new = split_events(log_frame(spark, LINES[:3]))
    ingest.merge_event_tables(spark, new, db, tmp_root)
    first = sorted(map(tuple, ingest.read_tables(spark, db).collect()), key=str)
    ingest.merge_event_tables(spark, new, db, tmp_root)
    second = sorted(map(tuple, ingest.read_tables(spark, db).collect()), key=str)
    assert first == second
    assert len(first) == 3  # one registration, two distinct loads


def test_upsert_updates_in_place_and_failed_batch_changes_nothing(spark, tmp_root):
    from eventlens.operators.events import split_events

    t = split_events(log_frame(spark, LINES))
    upsert.upsert_user_summary(spark, tmp_root, t["registered"], t["app_loaded"])
    t2 = split_events(log_frame(spark, LINES[1:2]))
    upsert.upsert_user_summary(spark, tmp_root, t2["registered"], t2["app_loaded"])
    rows = {r.initiator_id: r for r in upsert.read_summary(spark, tmp_root).collect()}
    assert rows[1].loads == 3 and rows[1].registrations == 1 and rows[1].active_days == 1
    assert rows[2].loads == 1 and rows[2].active_days == 0 and rows[2].first_load is None
    before = sorted(map(tuple, upsert.read_summary(spark, tmp_root).collect()), key=str)
    broken = t2["app_loaded"].withColumn("initiator_id", F.raise_error("made-up failure for the test"))
    with pytest.raises(Exception):
        upsert.upsert_user_summary(spark, tmp_root, t2["registered"], broken)
    assert sorted(map(tuple, upsert.read_summary(spark, tmp_root).collect()), key=str) == before


def test_upsert_stores_only_new_load_dates(spark, tmp_root):
    from eventlens.operators.events import split_events

    t = split_events(log_frame(spark, LINES))
    for _ in range(2):
        upsert.upsert_user_summary(spark, tmp_root, t["registered"], t["app_loaded"])
    days = t["app_loaded"].where("initiator_id is not null and date is not null").select("initiator_id", "date").distinct().count()
    assert spark.read.parquet(f"{tmp_root}/user_days/*").count() == days > 0
    assert upsert.read_summary(spark, tmp_root).agg(F.sum("active_days")).first()[0] == days


def test_upsert_reads_stored_days_of_the_batchs_dates_only(spark, tmp_root):
    none = spark.createDataFrame([], "initiator_id long, time timestamp, date date")
    # made-up loads: a repeated one, one without a user, one without a time, a clock far off
    days = [(1, "2024-12-01"), (1, "2024-12-01"), (None, "2024-12-02"), (2, None), (3, "0000-01-01"), (3, "2024-12-02")]
    loads = spark.createDataFrame(days, "initiator_id long, day string").selectExpr("initiator_id", "cast(day as timestamp) as time", "cast(day as date) as date")
    for batch in (loads, none, loads.where("initiator_id = 2"), loads.where("initiator_id = 3")):
        upsert.upsert_user_summary(spark, tmp_root, none, batch)
    assert {r.initiator_id: (r.loads, r.active_days) for r in upsert.read_summary(spark, tmp_root).select("initiator_id", "loads", "active_days").collect()} == {1: (2, 1), 2: (2, 0), 3: (4, 2)}
    later = upsert._new_days(spark, tmp_root, loads.where("initiator_id = 1").select("initiator_id", "date"))
    assert "EqualTo(date,2024-12-01)" in later._jdf.queryExecution().executedPlan().toString()
    assert later.count() == 0


def test_bucketed_tables_are_bucketed(spark, tmp_root):
    db = ingest.new_database_name("t")
    ingest.write_sorted_bucketed_tables(spark, log_frame(spark, LINES), tmp_root, db, buckets=4)
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.app_loaded").collect()}
    assert desc.get("Num Buckets") == "4"
    assert "initiator_id" in desc.get("Bucket Columns", "")
    assert spark.table(f"{db}.app_loaded").count() == 3


def test_each_bucket_of_a_date_is_one_sorted_file(spark, tmp_root):
    stamp = lambda i: f"2024-12-0{i % 2 + 1}T{i * 7 % 24:02d}:00:00.000Z"
    lines = [f'{{"event":"app_loaded","timestamp":"{stamp(i)}","initiator_id":{i * 31 % 50}}}' for i in range(400)]
    db = ingest.new_database_name("t")
    ingest.write_sorted_bucketed_tables(spark, log_frame(spark, lines).repartition(8), tmp_root, db, buckets=4)
    rows = spark.read.parquet(f"{tmp_root}/app_loaded").select(F.col("_metadata.file_path").alias("file"), "initiator_id", "time", F.monotonically_increasing_id().alias("at"))
    files = {}
    for row in rows.orderBy("at").collect():
        files.setdefault(row.file, []).append((row.initiator_id, row.time))
    assert len(files) == 8 and all(found == sorted(found) for found in files.values())


def test_raw_json_lines_files(spark, tmp_root):
    from eventlens.plans.ingest import ingest_event_log, read_tables
    from eventlens.sources.tables import read_raw_events, read_raw_lines

    path = os.path.join(tmp_root, "landing")
    os.makedirs(path)
    with open(os.path.join(path, "events-000.jsonl"), "w") as f:
        f.write("\n".join(LINES) + "\n")
    events = read_raw_events(spark, path)
    assert events.count() == 7
    assert set(events.columns) >= {"initiator_id", "timestamp", "event", "campaign", "time", "date"}
    db = ingest.new_database_name("t")
    ingest_event_log(spark, read_raw_lines(spark, path), tmp_root + "/out", db)
    assert {r.table: 0 for r in read_tables(spark, db).collect()} == {"registered": 0, "app_loaded": 0}
    assert read_tables(spark, db).count() == 4


def test_command_line_jobs(spark, tmp_root):
    from eventlens.__main__ import parser, run

    path = os.path.join(tmp_root, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.jsonl"), "w") as f:
        f.write("\n".join(LINES) + "\n")
    root = os.path.join(tmp_root, "tables")
    db = ingest.new_database_name("cli")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_root}/catalog'")
    run(parser().parse_args(["ingest", "-i", path, "-o", root, "-b", "4", "--database", db]), spark)
    # Registered on Sunday 2024-12-01; the load on Monday 2024-12-09 is two calendar weeks later.
    line = run(parser().parse_args(["retention", "-t", root, "-p", "week"]), spark)
    assert line == "target: 0.0 / total: 2.0 = metric: 0.00 %"
    line = run(parser().parse_args(["retention", "-t", root, "-p", "month"]), spark)
    assert line == "target: 0.0 / total: 2.0 = metric: 0.00 %"
    with pytest.raises(SystemExit):
        parser().parse_args(["ingest", "-i", path, "-o", root, "-b", "1001"])
    with pytest.raises(SystemExit):
        parser().parse_args(["retention", "-t", root, "-p", "day"])
