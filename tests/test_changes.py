"""Changes of stored tables: landing files, recovery, erasure and compaction, and what a stop leaves behind."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.plans import changes, ingest
from eventlens.sources import snapshots

SCHEMA = "line_id long, source_file string, line_no int, arrived_at timestamp, line string"


def line(event, stamp, user, **more):
    return json.dumps({"event": event, "timestamp": stamp, "initiator_id": user, **more})


# made-up log lines: plain ones, repeated ones, misspelt events and times, users without a number
LINES = [
    line("registered", "2024-12-01T10:00:00.000Z", 1, channel="organic"),
    line("app_loaded", "2024-12-09T10:00:00.000Z", 1, device_type="desktop"),
    line("app_loaded", "2024-12-09T10:00:00.000Z", 1, device_type="desktop"),
    line("app_loaded", "junk", "2"),
    line(" Registered", "2024-12-01T10:00:00.000Z", 3, channel="ads", device_type="tv"),
    line("app_loaded", "2024-12-09 10:00:00+01:00", 4, device_type="tv"),
    line("app_loaded", "2024-12-09 10:00:00+01:00", 4, device_type="tv"),
    line("App_Loaded ", "2024-12-31T23:30:00.5-18:00", 5),
    line("registered", "2025-02-30T10:00:00", 6),
    line("registered", "2024-12-02T10:00:00", "no number"),
    line("clicked", "2024-12-02T10:00:00.000Z", 1),
    "",
    "[1]",
]


def log(spark, lines=LINES, files=4):
    arrived = lambda i: dt.datetime(2024, 12, 1) + dt.timedelta(hours=10 * (i % files))
    return spark.createDataFrame([(i, f"f{i % files}", i, arrived(i), text) for i, text in enumerate(lines)], SCHEMA)


def table_rows(df):
    return Counter(map(tuple, df.collect()))


def strict_rows(spark, root, log):
    db = ingest.new_database_name("t")
    ingest.ingest_event_log(spark, log, root, db)
    return table_rows(ingest.read_tables(spark, db))


def stop(*_, **__):
    """Stands for the publication of a change, as if the job was stopped just before it."""
    raise KeyboardInterrupt("made-up stop")


def test_landing_files_are_in_both_tables_or_in_neither(spark, tmp_root, monkeypatch):
    publish = snapshots.publish
    assert changes.ingest_incremental_files(spark, log(spark), tmp_root, files_per_batch=1, max_batches=1) == 1
    before = table_rows(changes.read_tables(spark, tmp_root))
    monkeypatch.setattr(snapshots, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        changes.ingest_incremental_files(spark, log(spark), tmp_root, files_per_batch=2)
    assert table_rows(changes.read_tables(spark, tmp_root)) == before
    monkeypatch.setattr(snapshots, "publish", publish)
    assert changes.ingest_incremental_files(spark, log(spark), tmp_root, files_per_batch=2) == 2
    assert changes.ingest_incremental_files(spark, log(spark), tmp_root) == 0
    assert table_rows(changes.read_tables(spark, tmp_root)) == strict_rows(spark, tmp_root + "-whole", log(spark))
    assert sorted(row.source_file for row in snapshots.read(spark, tmp_root, changes.LANDED).collect()) == ["f0", "f1", "f2", "f3"]


def test_a_backlog_of_many_landing_files_takes_few_batches(spark, tmp_root):
    many = log(spark, LINES * 3, files=30)
    assert 1 < changes.ingest_incremental_files(spark, many, tmp_root, files_per_batch=1) <= 12
    assert table_rows(changes.read_tables(spark, tmp_root)) == strict_rows(spark, tmp_root + "-whole", many)


def test_two_jobs_cannot_publish_the_same_snapshot(spark, tmp_root):
    changes.ingest_incremental_files(spark, log(spark), tmp_root)
    base = snapshots.current(spark, tmp_root)
    snapshots.publish(spark, tmp_root, base, {})
    with pytest.raises(snapshots.ConcurrentChange):
        snapshots.publish(spark, tmp_root, base, {})


def test_recovered_events_replace_rows_without_time(spark, tmp_root, monkeypatch):
    before = strict_rows(spark, tmp_root, log(spark))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        snapshots.adopt(spark, tmp_root, changes.SCHEMAS)
        patched.setattr(snapshots, "publish", stop)
        changes.recover_rejected_events(spark, tmp_root, log(spark))
    assert table_rows(changes.read_tables(spark, tmp_root)) == before
    for _ in range(2):
        found = {row.line_id: row for row in changes.recover_rejected_events(spark, tmp_root, log(spark)).collect()}
        assert {i: (row.event, row.channel, row.device_type, row.initiator_id, str(row.time)) for i, row in found.items()} == {
            4: ("registered", "ads", None, 3, "2024-12-01 10:00:00"),
            5: ("app_loaded", None, "tv", 4, "2024-12-09 09:00:00"),
            6: ("app_loaded", None, "tv", 4, "2024-12-09 09:00:00"),
            7: ("app_loaded", None, None, 5, "2025-01-01 17:30:00.500000"),
        }
        after = table_rows(changes.read_tables(spark, tmp_root))
        assert sum(after.values()) == sum(before.values()) + 2
        users = Counter()
        for row, count in after.items():
            users[row[5], row[4] is None] += count
        assert users == {(1, False): 3, (2, True): 1, (3, False): 1, (4, False): 2, (5, False): 1, (6, True): 1, (None, True): 1}


def test_erasure_touches_only_dates_of_listed_users(spark, tmp_root, monkeypatch):
    before = strict_rows(spark, tmp_root, log(spark))
    changes.store_raw_log(spark, tmp_root, log(spark))
    base = snapshots.current(spark, tmp_root)
    users = spark.createDataFrame([(3,), (4,), (4,), (None,), (99,)], "initiator_id long")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(snapshots, "publish", stop)
        changes.erase_users(spark, tmp_root, users)
    assert table_rows(changes.read_tables(spark, tmp_root)) == before
    assert changes.erase_users(spark, tmp_root, users) == {"registered": 0, "app_loaded": 2, "event_log": 3}
    now = snapshots.current(spark, tmp_root)
    assert now.note == {"erased": {"registered": 0, "app_loaded": 2, "event_log": 3}}
    assert now.tables["registered"] == base.tables["registered"]
    assert now.tables["app_loaded"]["date=2024-12-09"] == base.tables["app_loaded"]["date=2024-12-09"]
    assert table_rows(changes.read_tables(spark, tmp_root)) == Counter({row: n for row, n in before.items() if row[5] not in (3, 4)})
    assert {row.line_id for row in snapshots.read(spark, tmp_root, "event_log").collect()} == set(range(len(LINES))) - {4, 5, 6}
    assert changes.erase_users(spark, tmp_root, users) == {"registered": 0, "app_loaded": 0, "event_log": 0}
    assert snapshots.current(spark, tmp_root) == now
    folders = lambda snapshot: {folder for parts in snapshot.tables.values() for part in parts.values() for folder in part}
    assert set(snapshots.superseded_folders(spark, tmp_root)) == folders(base) - folders(now) != set()


def test_erasure_of_a_short_list_moves_no_rows_between_tasks(spark, tmp_root, monkeypatch):
    strict_rows(spark, tmp_root, log(spark))
    plans, write = [], snapshots.write_parts

    def noted(rows, *args, clustered=False):
        plans.append((clustered, rows._jdf.queryExecution().executedPlan().toString()))
        return write(rows, *args, clustered=clustered)

    monkeypatch.setattr(snapshots, "write_parts", noted)
    changes.erase_users(spark, tmp_root, spark.createDataFrame([(1,)], "initiator_id long"))
    assert len(plans) == 2
    assert all(clustered and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for clustered, plan in plans)


def test_withdrawal_takes_back_each_row_as_often_as_the_files_brought_it(spark, tmp_root, monkeypatch):
    before = strict_rows(spark, tmp_root, log(spark))
    others = strict_rows(spark, tmp_root + "-others", log(spark).where("source_file <> 'f1'"))
    base = snapshots.adopt(spark, tmp_root, changes.SCHEMAS)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(snapshots, "publish", stop)
        changes.withdraw_landing_files(spark, tmp_root, log(spark), "f1")
    assert table_rows(changes.read_tables(spark, tmp_root)) == before
    assert changes.withdraw_landing_files(spark, tmp_root, log(spark), "f1") == 1
    assert table_rows(changes.read_tables(spark, tmp_root)) == others != before
    now = snapshots.current(spark, tmp_root)
    assert now.tables["registered"]["date=2024-12-01"] == base.tables["registered"]["date=2024-12-01"]
    assert changes.withdraw_landing_files(spark, tmp_root, log(spark), "f1") == 0 and snapshots.current(spark, tmp_root) == now


def test_withdrawal_leaves_files_that_were_not_ingested_yet(spark, tmp_root):
    changes.ingest_incremental_files(spark, log(spark), tmp_root, files_per_batch=1, max_batches=1)
    before = table_rows(changes.read_tables(spark, tmp_root))
    assert changes.withdraw_landing_files(spark, tmp_root, log(spark), "f1") == 0
    assert table_rows(changes.read_tables(spark, tmp_root)) == before


def files_by_date(spark, root, event):
    rows = snapshots.current(spark, root).tables[event]
    return {day: sum(name.endswith(".parquet") for folder in folders for name in os.listdir(f"{root}/{folder}")) for day, folders in rows.items()}


def test_compaction_leaves_one_file_for_a_small_date(spark, tmp_root, monkeypatch):
    changes.ingest_incremental_files(spark, log(spark), tmp_root, files_per_batch=1)
    before = table_rows(changes.read_tables(spark, tmp_root))
    assert max(files_by_date(spark, tmp_root, "app_loaded").values()) > 1
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(snapshots, "publish", stop)
        changes.compact_tables(spark, tmp_root)
    assert table_rows(changes.read_tables(spark, tmp_root)) == before
    base = snapshots.current(spark, tmp_root)
    assert changes.compact_tables(spark, tmp_root)
    assert table_rows(changes.read_tables(spark, tmp_root)) == before
    now = snapshots.current(spark, tmp_root)
    for event in ("registered", "app_loaded"):
        assert set(files_by_date(spark, tmp_root, event).values()) == {1}
        kept = [day for day, folders in base.tables[event].items() if len(folders) == 1]
        assert all(now.tables[event][day] == base.tables[event][day] for day in kept)
    assert changes.compact_tables(spark, tmp_root) == {} and snapshots.current(spark, tmp_root) == now


def test_a_large_date_ends_as_files_of_about_the_target_size(spark, tmp_root):
    rows = spark.range(0, 40000, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("device_type"), F.lit("app_loaded").alias("event"),
        F.expr("timestamp '2024-12-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id)").alias("time"), F.col("id").alias("initiator_id"), F.lit(dt.date(2024, 12, 1)).alias("date"),
    )
    rows.write.partitionBy("date").parquet(f"{tmp_root}/app_loaded")
    target = 600_000
    assert changes.compact_tables(spark, tmp_root, target_bytes=target) == {"app_loaded": 1}
    (folder,) = snapshots.current(spark, tmp_root).tables["app_loaded"]["date=2024-12-01"]
    sizes = [os.path.getsize(f"{tmp_root}/{folder}/{name}") for name in os.listdir(f"{tmp_root}/{folder}") if name.endswith(".parquet")]
    assert len(sizes) > 2 and all(target / 2 < size < target * 2 for size in sizes)
    assert changes.read_tables(spark, tmp_root).distinct().count() == 40000


def test_more_batches_of_landing_files_take_no_more_spark_jobs(spark, tmp_root):
    def jobs(files_per_batch):
        group = f"landing-{files_per_batch}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            batches = changes.ingest_incremental_files(spark, log(spark), f"{tmp_root}/{group}", files_per_batch)
        finally:
            spark.sparkContext._jsc.clearJobGroup()
        return batches, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    (one, least), (four, most) = jobs(4), jobs(1)
    assert (one, four) == (1, 4)
    assert most <= least + 2  # listing a few more folders
