"""Streaming jobs on small landing folders built by the tests."""

import datetime as dt
import os
import threading
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.operators.retention import retention
from eventlens.sources.schemas import EVENT_LOG_SCHEMA, table_schema
from eventlens.streaming import jobs

BASE = dt.datetime(2024, 12, 1)


def land(folder, files):
    """Write one Parquet file per (name, arrived_at, lines); mtimes follow list order."""
    os.makedirs(folder, exist_ok=True)
    line_id = 0
    now = time.time() - 10 * len(files)
    for rank, (name, arrived, lines) in enumerate(files):
        ids = list(range(line_id, line_id + len(lines)))
        line_id += len(lines)
        table = pa.table(
            {
                "line_id": pa.array(ids, pa.int64()),
                "source_file": pa.array([name] * len(lines)),
                "line_no": pa.array(list(range(len(lines))), pa.int32()),
                "arrived_at": pa.array([arrived] * len(lines), pa.timestamp("us", tz="UTC")),
                "line": pa.array(lines),
            }
        )
        path = os.path.join(folder, f"{rank:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (now + rank * 10, now + rank * 10))


def load(ts, user=1):
    return '{"event":"app_loaded","timestamp":"%s","initiator_id":%d}' % (ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"), user)


def reg(ts, user=1):
    return '{"event":"registered","timestamp":"%s","initiator_id":%d}' % (ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"), user)


def test_dedupe_forgets_after_four_days(spark, tmp_root):
    day = dt.timedelta(days=1)
    # Made-up landing files: "x" arrives at days 0, 3, 5, 8.5 and 9.5; "y" twice in one file.
    files = [
        ("a", BASE, ["x", "y", "y"]),
        ("b", BASE + 3 * day, ["x"]),
        ("c", BASE + 5 * day, ["x", ""]),
        ("d", BASE + 8 * day + day / 2, ["x", ""]),
        ("e", BASE + 9 * day + day / 2, ["x"]),
    ]
    land(tmp_root + "/landing", files)
    for per_trigger in (1, 3):
        out = f"{tmp_root}/out{per_trigger}"
        stream = jobs.read_landing_stream(spark, tmp_root + "/landing", per_trigger)
        jobs.stream_dedupe(spark, stream, out, out + "/ck")
        kept = sorted((r.source_file, r.line) for r in jobs.deduped_lines(spark, out).collect())
        assert kept == [("a", "x"), ("a", "y"), ("c", ""), ("c", "x"), ("e", "x")]


def test_watermark_drops_loads_older_than_a_day_before_the_latest(spark, tmp_root):
    hour = dt.timedelta(hours=1)
    files = [
        ("a", BASE, [load(BASE + 30 * hour)]),
        ("b", BASE + hour, [load(BASE + 6 * hour), load(BASE + 7 * hour, 2)]),
        ("c", BASE + 2 * hour, [load(BASE + 50 * hour), "not json"]),
        ("d", BASE + 3 * hour, [load(BASE + 26 * hour), load(BASE + 25 * hour)]),
    ]
    land(tmp_root + "/landing", files)
    out = tmp_root + "/out"
    jobs.stream_watermarked_loads(spark, jobs.read_landing_stream(spark, tmp_root + "/landing", 2), out, out + "/ck")
    kept = sorted(r.time for r in jobs.watermarked_loads(spark, out, "kept").collect())
    late = sorted(r.time for r in jobs.watermarked_loads(spark, out, "late").collect())
    # Watermarks before a, b, c, d: none, 6h, 6h, 26h (largest earlier load minus a day).
    assert kept == [BASE + 7 * hour, BASE + 30 * hour, BASE + 50 * hour]
    assert late == [BASE + 6 * hour, BASE + 25 * hour, BASE + 26 * hour]
    daily = {r.date: (r.loads, r.users) for r in jobs.daily_loads_from_kept(spark, out).collect()}
    assert daily == {dt.date(2024, 12, 1): (1, 1), dt.date(2024, 12, 2): (1, 1), dt.date(2024, 12, 3): (1, 1)}


def test_stream_retention_equals_batch_whichever_side_arrives_first(spark, tmp_root):
    week = dt.timedelta(days=7)
    files = [
        ("a", BASE, [load(BASE + week, 1), reg(BASE, 2)]),
        ("b", BASE + week, [reg(BASE, 1), load(BASE + 2 * week, 3)]),
        ("c", BASE + 2 * week, [load(BASE + week, 2), '{"event":"app_loaded","initiator_id":4}']),
    ]
    land(tmp_root + "/landing", files)
    out = tmp_root + "/out"
    jobs.stream_retention_state(spark, jobs.read_landing_stream(spark, tmp_root + "/landing", 1), out, out + "/ck")
    row = jobs.retention_from_state(spark, out).first()
    assert (row.target, row.total, row.metric_pct) == (2, 4, 50.0)
    regs = spark.createDataFrame([("x", "registered", BASE, u, BASE.date()) for u in (1, 2)], table_schema("registered"))
    loads = spark.createDataFrame(
        [("d", "app_loaded", t, u, t.date() if t else None) for u, t in ((1, BASE + week), (3, BASE + 2 * week), (2, BASE + week), (4, None))],
        table_schema("app_loaded"),
    )
    batch = retention(regs, loads, "week").first()
    assert (batch.target, batch.total) == (row.target, row.total)


def test_dedupe_keeps_lines_of_files_that_land_late(spark, tmp_root):
    day = dt.timedelta(days=1)
    # Made-up landing files: the second one arrived a day before the first.
    land(tmp_root + "/landing", [("a", BASE + day, ["x"]), ("b", BASE, ["only here", "x"]), ("c", BASE + day, ["z"])])
    out = tmp_root + "/out"
    jobs.stream_dedupe(spark, jobs.read_landing_stream(spark, tmp_root + "/landing", 1), out, out + "/ck")
    kept = {r.line for r in jobs.deduped_lines(spark, out).collect()}
    assert kept == {"x", "only here", "z"}


def test_dedupe_remembers_lines_over_a_restart(spark, tmp_root):
    out = tmp_root + "/out"
    for rank, lines in enumerate((["x"], ["x", "y"])):
        land(f"{tmp_root}/part{rank}", [(str(rank), BASE, lines)])
        os.makedirs(tmp_root + "/landing", exist_ok=True)
        os.rename(f"{tmp_root}/part{rank}/0000.parquet", f"{tmp_root}/landing/{rank}.parquet")
        jobs.stream_dedupe(spark, jobs.read_landing_stream(spark, tmp_root + "/landing"), out, out + "/ck")
    assert sorted(r.line for r in jobs.deduped_lines(spark, out).collect()) == ["x", "y"]


def test_a_backlog_of_many_small_files_takes_few_batches(spark, tmp_root):
    land(tmp_root + "/landing", [(f"{n:02d}", BASE, [str(n)]) for n in range(30)])
    out = tmp_root + "/out"
    query = jobs.stream_dedupe(spark, jobs.read_landing_stream(spark, tmp_root + "/landing", 1), out, out + "/ck")
    assert 1 < query.lastProgress["batchId"] + 1 <= 12
    assert jobs.deduped_lines(spark, out).count() == 30


def test_a_batch_of_many_files_looks_them_up_in_few_tasks(spark, tmp_root):
    files = spark.sparkContext.defaultParallelism + 40
    land(tmp_root + "/landing", [(f"{n:02d}", BASE, [reg(BASE, n)]) for n in range(files)])
    out = tmp_root + "/out"
    query = jobs.stream_retention_state(spark, jobs.read_landing_stream(spark, tmp_root + "/landing", files), out, out + "/ck", state_partitions=2)
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(stage) for job in seen.getJobIdsForGroup(str(query.runId)) for stage in seen.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= spark.sparkContext.defaultParallelism
    assert jobs.retention_from_state(spark, out).first().total == files


def test_weekly_retention_parses_only_lines_that_spell_a_stored_event(spark, tmp_root, monkeypatch):
    land(tmp_root + "/landing", [("a", BASE, [reg(BASE)])])
    plans = []
    monkeypatch.setattr(jobs, "_run", lambda writer, *_: plans.append(writer._df._jdf.queryExecution().analyzed().toString()))
    jobs.stream_retention_state(spark, jobs.read_landing_stream(spark, tmp_root + "/landing"), tmp_root, tmp_root + "/ck")
    assert all(f"Contains(line#" in plans[0] and f", {event})" in plans[0] for event in jobs.EVENTS)


def test_a_second_stream_into_the_same_tables_adds_its_rows(spark, tmp_root):
    for rank in (1, 2):
        land(f"{tmp_root}/landing{rank}", [("a", BASE, [reg(BASE, rank)])])
        jobs.stream_ingest(spark, jobs.read_landing_stream(spark, f"{tmp_root}/landing{rank}"), tmp_root + "/root", f"{tmp_root}/ck{rank}")
    found = spark.read.parquet(tmp_root + "/root/registered").collect()
    assert sorted(r.initiator_id for r in found) == [1, 2]


def test_dedupe_forgets_by_arrival_time_only(spark, tmp_root, monkeypatch):
    """A pause changes nothing, and a batch run again after a stop adds nothing twice."""
    from eventlens.sources import snapshots

    day, out, publish = dt.timedelta(days=1), tmp_root + "/out", snapshots.publish
    run = lambda: jobs.stream_dedupe(spark, jobs.read_landing_stream(spark, tmp_root + "/landing", 1), out, out + "/ck")

    def published_but_not_reported(*args, **more):
        publish(*args, **more)
        raise RuntimeError("made-up stop after the batch was published")

    land(tmp_root + "/landing", [("a", BASE, ["x", "y"]), ("b", BASE + 4 * day, ["x"]), ("c", BASE + 4 * day + day / 24, ["y", "x"])])
    monkeypatch.setattr(snapshots, "publish", published_but_not_reported)
    with pytest.raises(Exception, match="made-up stop"):
        run()
    monkeypatch.setattr(snapshots, "publish", publish)
    run()
    assert sorted((r.source_file, r.line) for r in jobs.deduped_lines(spark, out).collect()) == [("a", "x"), ("a", "y"), ("c", "x"), ("c", "y")]
    days = snapshots.current(spark, out).tables["digests"]
    assert sorted(days) == [f"date={(BASE + n * day).date()}" for n in (0, 4)]


def test_ingest_parses_each_line_once_for_all_its_tables(spark, tmp_root, monkeypatch):
    from eventlens.functions import parsing

    parse, parses = parsing._line_values, []
    monkeypatch.setattr(parsing, "_line_values", lambda *args: parses.append(1) or parse(*args))
    # made-up lines: whole events, one without a time, one of another type, one that is no JSON
    lines = [reg(BASE, 1), load(BASE, 2), '{"event":"app_loaded","initiator_id":3}', load(BASE, 4).replace("app_loaded", "clicked"), "not json"]
    land(tmp_root + "/landing", [("a", BASE, lines)])
    jobs.stream_ingest(spark, jobs.read_landing_stream(spark, tmp_root + "/landing"), tmp_root + "/root", tmp_root + "/ck")
    stored = {name: spark.read.parquet(f"{tmp_root}/root/{name}").collect() for name in ("registered", "app_loaded", "bad_lines")}
    assert [r.initiator_id for r in stored["registered"]] == [1]
    assert sorted(r.initiator_id for r in stored["app_loaded"]) == [2, 3]
    assert sorted((r.line_id, r.reason, r.line) for r in stored["bad_lines"]) == [(2, "bad_time", lines[2]), (4, "not_object", lines[4])]
    assert len(parses) == 1


def test_tables_of_a_batch_are_written_side_by_side(spark, tmp_root, monkeypatch):
    from eventlens.sources import commit

    both, cluster = threading.Barrier(2, timeout=30), commit.cluster_by_date
    monkeypatch.setattr(commit, "cluster_by_date", lambda *args: both.wait() >= 0 and cluster(*args))
    rows = spark.createDataFrame([(1, BASE.date())], "id int, date date")
    commit.stage_batch(spark, tmp_root, "batch", {"one": rows, "two": rows}, ["a"])
    assert commit.publish_batch(spark, tmp_root, "batch") == ["a"]
    assert [spark.read.parquet(f"{tmp_root}/{name}").count() for name in ("one", "two")] == [1, 1]
