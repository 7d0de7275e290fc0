"""Column functions: parsing, period keys, rounding and the printed line."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.metrics import pct_half_up, retention_summary_text, round_half_up
from eventlens.functions.parsing import parse_lines
from eventlens.functions.periods import (
    next_month_key,
    next_week_key,
    next_year_key,
    this_month_key,
    this_week_key,
    this_year_key,
    utc_date,
)

UTC = dt.timezone.utc


def _parse(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    return {r.line_id: r for r in parse_lines(df).collect()}


def test_timestamp_with_milliseconds_gives_time_and_date(spark):
    rows = _parse(spark, ['{"event":"registered","timestamp":"2020-12-31T22:22:22.222Z","initiator_id":1}'])
    r = rows[0]
    assert r.time == dt.datetime(2020, 12, 31, 22, 22, 22, 222000)
    assert r.date == dt.date(2020, 12, 31)
    assert r.initiator_id == 1 and r.event == "registered"


@pytest.mark.parametrize(
    "ts",
    [
        "2024-03-05T10:00:00Z",
        "2024-03-05T10:00:00.123456Z",
        "2024-03-05T10:00:00.123+01:00",
        "2024-03-05T10:00:00.123Z (retry)",
        "2024-03-05 10:00:00.123",
        "2025-02-30T10:00:00.000Z",
        "",
        "2024-3-5T10:00:00.000Z",
    ],
)
def test_malformed_timestamps_give_null_time_but_keep_row(spark, ts):
    rows = _parse(spark, ['{"event":"app_loaded","timestamp":"%s","initiator_id":7}' % ts])
    assert rows[0].is_object and rows[0].time is None and rows[0].date is None
    assert rows[0].timestamp == ts


def test_time_does_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0, '{"timestamp":"2024-03-05T02:00:00.000Z"}')], "line_id long, line string")
        r = parse_lines(df).select(F.unix_millis("time").alias("ms"), "date").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.ms == int(dt.datetime(2024, 3, 5, 2, tzinfo=UTC).timestamp() * 1000)
    assert r.date == dt.date(2024, 3, 5)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1", 1),
        ('"2"', 2),
        ('" 5764607523034234887 "', 5764607523034234887),
        ("5764607523034234887", 5764607523034234887),
        ('"abc"', None),
        ("1.5", None),
        ('"1.5"', None),
        ("99999999999999999999", None),
        ("true", None),
        ("null", None),
        ('{"id":1}', None),
    ],
)
def test_initiator_id_rules(spark, raw, expected):
    rows = _parse(spark, ['{"event":"registered","initiator_id":%s}' % raw])
    assert rows[0].initiator_id == expected


def test_non_object_lines_and_field_types(spark):
    lines = [
        "",
        "   ",
        '[{"event":"registered"}]',
        '{"event":"registered","timestamp":"2024-12-03T21:24:32.764Z","initiator_id":5764',
        '{"event":5,"channel":"invite","extra":{"a":[1]}}',
        '  {"event" : "Registered" , "campaign":"caf\\u00e9 \\"x\\""}  ',
    ]
    rows = _parse(spark, lines)
    assert [rows[i].is_object for i in range(6)] == [False, False, False, False, True, True]
    assert rows[4].event is None and rows[4].channel == "invite"
    assert rows[5].event == "Registered" and rows[5].campaign == 'café "x"'


def test_label_and_calendar_keys_on_new_year(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 31),), (dt.date(2021, 1, 1),), (dt.date(2019, 12, 30),)], "d date")
    got = df.select(
        this_week_key("d"), next_week_key("d"), this_month_key("d"), next_month_key("d"), this_year_key("d"), next_year_key("d")
    ).collect()
    assert tuple(got[0]) == ("2020-53", "2021-1", "2020-12", "2021-1", 2020, 2021)
    assert got[1][0] == "2021-53"
    assert got[2][0] == "2019-1"


def test_utc_date_of_last_millisecond(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 23, 59, 59, 999000, tzinfo=UTC),)], "t timestamp")
    assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 10)


@pytest.mark.parametrize(
    "target, total, pct, text",
    [
        (554, 149990, 0.37, "target: 554.0 / total: 149990.0 = metric: 0.37 %"),
        (201, 20000, 1.01, "target: 201.0 / total: 20000.0 = metric: 1.01 %"),
        (23, 160, 14.38, "target: 23.0 / total: 160.0 = metric: 14.38 %"),
        (36, 250, 14.4, "target: 36.0 / total: 250.0 = metric: 14.40 %"),
        (1, 3, 33.33, "target: 1.0 / total: 3.0 = metric: 33.33 %"),
        (5000000, 10000000, 50.0, "target: 5000000.0 / total: 10000000.0 = metric: 50.00 %"),
        (0, 0, None, "target: 0.0 / total: 0.0"),
    ],
)
def test_percentage_rounds_half_up_in_decimal(spark, target, total, pct, text):
    df = spark.createDataFrame([(target, total)], "t long, n long")
    r = df.select(pct_half_up("t", "n").alias("p"), retention_summary_text("t", "n").alias("s")).first()
    assert r.p == pct
    assert r.s == text


def test_round_half_up(spark):
    assert spark.range(1).select(round_half_up(F.lit(3.141592), 2)).first()[0] == 3.14


def test_only_a_whole_single_object_counts(spark):
    # made-up lines, most of them damaged on purpose
    lines = {
        '{"event":"registered","initiator_id":5} trailing': None,
        '{"event":"registered"}{"event":"registered"}': None,
        '{"event":"registered"},{"event":"registered"}': None,
        '{"event":"registered"}]': None,
        '{"event":"registered"},"end"]': None,
        ' {"event":"registered","initiator_id":5} ': ("registered", 5, "5"),
        '{"event":"app_loaded","event":"registered","initiator_id":" 7 "}': ("registered", 7, " 7 "),
        '{"event":"registered","initiator_id":5.0}': ("registered", None, None),
        '{"event":"registered","initiator_id":505.5}': ("registered", None, "505.5"),
        '{"event":"registered","initiator_id":true}': ("registered", None, "true"),
    }
    given = spark.createDataFrame([(line,) for line in lines], "line string")
    typed = {r.line: (r.event, r.initiator_id) if r.is_object else None for r in parse_lines(given).collect()}
    raw = {r.line: r.initiator_id for r in parse_lines(given, typed_id=False).collect()}
    assert typed == {line: wanted and wanted[:2] for line, wanted in lines.items()}
    assert all(raw[line] == wanted[2] for line, wanted in lines.items() if wanted and wanted[2])
