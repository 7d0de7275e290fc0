"""Visits, raw ids as written, and the prediction's border in time, on small made-up logs."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators import journeys, quality
from eventlens.operators.prediction import predict_next_week_return
from eventlens.plans import reports

SCHEMA = "line_id long, source_file string, line_no int, arrived_at timestamp, line string"
START = dt.datetime(2024, 12, 1, 23, 0)


def log(spark, lines):
    return spark.createDataFrame([(i, "f", i, START + dt.timedelta(hours=i), line) for i, line in enumerate(lines)], SCHEMA)


def event(minute, user=1, name="app_loaded"):
    stamp = START + dt.timedelta(minutes=minute)
    return json.dumps({"event": name, "timestamp": stamp.strftime("%Y-%m-%dT%H:%M:%S.") + f"{stamp.microsecond // 1000:03d}Z", "initiator_id": user})


def test_sessions_join_over_hours_and_midnight(spark):
    minutes = [0, 29, 58, 88, 118.00001, 148.0001, 300, 300, 331]
    lines = [event(m) for m in minutes] + [event(0, name=None), event(45, user=2, name="clicked")]
    random.Random(1).shuffle(lines)
    found = {(row.initiator_id, row.session_start): (row.session_end, row.events, row.app_loads) for row in journeys.user_sessions(log(spark, lines)).collect()}
    at = lambda minute: START + dt.timedelta(milliseconds=int(minute * 60000))
    assert found == {
        (1, at(0)): (at(118), 6, 5),
        (1, at(148.0001)): (at(148.0001), 1, 1),
        (1, at(300)): (at(300), 1, 1),
        (1, at(331)): (at(331), 1, 1),
        (2, at(45)): (at(45), 1, 0),
    }


def test_sessions_of_a_busy_user_are_dealt_out_by_hour(spark):
    plan = journeys.user_sessions(log(spark, [event(0)]))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(initiator_id" in plan and "hour" in plan.split("hashpartitioning(initiator_id", 2)[1]


def test_unreadable_ids_are_as_written(spark):
    line = lambda value: '{"event":"a", "initiator_id" : ' + value + ' ,"more":{"initiator_id":"inner"}}'
    unreadable = {"505.50": "505.50", "1e3": "1e3", "true": "true", '{"a": [1, 2.0]}': '{"a": [1, 2.0]}', '""': "", '" x\\u00e9 "': " xé ", "99999999999999999999": "99999999999999999999"}
    lines = [line(value) for value in [*unreadable, *unreadable, "5", '" 7 "', "null"]]
    lines += ['{"initiator_id":1.5,"initiator_id":2.50}', '{"initiator_id":"no","initiator_id":3}', '{"initi\\u0061tor_id":4.0}', '{"event":"initiator_id: 6.5"}', '{"initiator_id":7.5', "[1.5]"]
    found = {row.raw_id: (row.lines, row.first_arrived_at, row.last_arrived_at) for row in quality.unreadable_user_ids(log(spark, lines)).collect()}
    assert {raw: n for raw, (n, _, _) in found.items()} == dict.fromkeys(unreadable.values(), 2) | {"2.50": 1, "4.0": 1}
    assert found["1e3"][1:] == (START + dt.timedelta(hours=1), START + dt.timedelta(hours=8))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return reports.registered(spark, sf001), reports.app_loaded(spark, sf001)


def test_prediction_beats_the_base_rate(spark, tables):
    scored = predict_next_week_return(*tables).where("registration_week <= '2024-10-28'")
    week = F.trunc("time", "week").alias("after")
    loads = tables[1].select("initiator_id", week).distinct().withColumn("back", F.lit(1))
    rows = scored.withColumn("after", F.date_add("registration_week", 7)).join(loads, ["initiator_id", "after"], "left").na.fill(0, ["back"]).collect()
    share = sum(row.back for row in rows) / len(rows)
    loss = lambda guess: -sum(math.log(guess(row) if row.back else 1 - guess(row)) for row in rows) / len(rows)
    assert len(rows) > 100 and loss(lambda row: row.probability) < 0.9 * loss(lambda row: share)


def test_later_rows_change_no_probability(spark, tables):
    border = dt.date(2024, 8, 5)
    before = {row.initiator_id: row.probability for row in predict_next_week_return(*tables).where(F.col("registration_week") < border).collect()}
    cut = [table.where(F.col("time") < F.lit(border).cast("timestamp")) for table in tables]
    after = {row.initiator_id: row.probability for row in predict_next_week_return(*cut).collect()}
    assert before and after.keys() == before.keys()
    assert all(math.isclose(after[user], before[user], abs_tol=1e-6) for user in after)


def test_prediction_without_history(spark, tables):
    assert predict_next_week_return(*(table.limit(0) for table in tables)).collect() == []
    fresh = [table.where(F.col("time") >= "2024-07-01") for table in tables]
    assert all(0 <= row.probability <= 1 for row in predict_next_week_return(*fresh).collect())


def test_transitions_cross_stretches_and_end_after_half_an_hour(spark):
    # made-up visits: successors in the next hour, exactly half an hour later, a moment too late, and at the same time
    lines = [event(40, name="a"), event(69, name="b"), event(99, name="c"), event(129.001, name="a"), event(129.001, name="d"), event(41, user=2, name="a")]
    found = {(r.event, r.next_event): (r.transitions, r.users, r.share_pct) for r in journeys.event_transitions(log(spark, lines)).collect()}
    assert found == {("a", "b"): (1, 1, 33.33), ("a", "d"): (1, 1, 33.33), ("a", None): (1, 1, 33.33), ("b", "c"): (1, 1, 100.0), ("c", None): (1, 1, 100.0), ("d", None): (1, 1, 100.0)}


def test_field_types_are_those_written(spark):
    # made-up values in every form that JSON has
    line = '{"i":-3,"big":99999999999999999999,"f":5.0,"e":1e3,"huge":1e30,"s":"1","n":null,"b":true,"o":{"x":1},"l":[1],"k\\u00e9":1,"r":2,"r":1e2," i":0}'
    found = {row.field: row.type for row in quality.log_field_profile(log(spark, [line, "[1]", "", "{}"])).collect()}
    assert found == {
        "i": "integer", "big": "integer", "f": "decimal", "e": "decimal", "huge": "decimal", "s": "string", "n": "null", "b": "boolean",
        "o": "object", "l": "array", "ké": "integer", "r": "decimal", " i": "integer",
    }


def test_field_profile_equals_counting_with_a_json_reader(spark, odd):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "integer", float: "decimal"}
    want = {}
    for row in reports.event_log(spark, odd).collect():
        try:
            value = json.loads(row.line)
        except ValueError:
            continue
        for field, item in value.items() if isinstance(value, dict) else ():
            lines, first, last = want.get((field, kinds[type(item)]), (0, row.arrived_at, row.arrived_at))
            want[field, kinds[type(item)]] = (lines + 1, min(first, row.arrived_at), max(last, row.arrived_at))
    found = {(r.field, r.type): (r.lines, r.first_arrived_at, r.last_arrived_at) for r in reports.log_field_profile(spark, odd).collect()}
    assert found == want
