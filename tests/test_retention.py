"""Retention on small hand-built logs with known answers, and its properties."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.operators import retention as ret
from eventlens.sources.schemas import table_schema


def ts(text):
    """'2024-03-10T23:59:59.999' or a bare date -> naive UTC datetime; None stays None."""
    if text is None:
        return None
    if "T" not in text:
        text += "T00:00:00"
    return dt.datetime.fromisoformat(text)


def tables(spark, regs, loads):
    r = spark.createDataFrame(
        [("organic", "registered", ts(t), u, ts(t).date() if t else None) for u, t in regs], table_schema("registered")
    )
    a = spark.createDataFrame(
        [("desktop", "app_loaded", ts(t), u, ts(t).date() if t else None) for u, t in loads], table_schema("app_loaded")
    )
    return r, a


# Hand-made edge log: per user, registrations and loads around period edges.
EDGE_REGS = [
    (10, "2024-03-10T23:59:59.999"),
    (11, "2024-03-04"),
    (12, "2024-03-04"),
    (13, "2024-03-04"),
    (14, "2020-12-21"),
    (15, "2020-12-25"),
    (16, "2018-12-26"),
    (17, "2024-01-31"),
    (18, "2024-02-29"),
    (19, "2024-01-01"),
    (19, "2024-03-04"),
    (20, "2024-03-04"),
    (22, None),
    (23, "2024-03-12"),
    (None, "2024-03-04"),
]
EDGE_LOADS = [
    (10, "2024-03-11"),
    (11, "2024-03-10T23:59:59.999"),
    (12, "2024-03-17T23:59:59.999"),
    (12, "2024-03-17T23:59:59.999"),
    (13, "2024-03-18"),
    (14, "2021-01-01"),
    (15, "2020-12-28"),
    (16, "2019-12-30"),
    (17, "2024-02-29"),
    (18, "2025-02-28"),
    (19, "2024-03-12"),
    (21, "2024-03-12"),
    (22, None),
    (23, "2024-03-05"),
    (None, "2024-03-12"),
]


@pytest.mark.parametrize(
    "period, target, pct",
    [("week", 5, 35.71), ("week_label", 4, 28.57), ("month", 2, 14.29), ("year", 3, 21.43)],
)
def test_edge_log(spark, period, target, pct):
    r, a = tables(spark, EDGE_REGS, EDGE_LOADS)
    row = ret.retention_counts(r, a, [period]).first()
    assert (row.period, row.target, row.total, row.metric_pct) == (period, target, 14, pct)


def test_edge_log_flags_and_discrepancies(spark):
    r, a = tables(spark, EDGE_REGS, EDGE_LOADS)
    flags = {x.initiator_id: x for x in ret.retention_flags(r, a).collect()}
    assert {u for u, f in flags.items() if f.week} == {10, 12, 14, 15, 19}
    assert {u for u, f in flags.items() if f.week_label} == {10, 12, 16, 19}
    diff = {x.initiator_id for x in ret.week_key_discrepancies(r, a).collect()}
    assert diff == {14, 15, 16}


def test_sample_log(spark):
    regs = [(1, "2020-11-02T06:21:14"), (2, "2020-11-02T07:00:14"), (3, "2020-11-03T07:00:14")]
    loads = [(1, "2020-11-03T06:24:42"), (2, "2020-11-11T10:13:42"), (2, "2020-11-12T11:08:42"), (3, "2020-11-17T11:08:42")]
    r, a = tables(spark, regs, loads)
    got = {x.period: (x.target, x.total, x.metric_pct) for x in ret.retention_counts(r, a, ["week", "month", "year"]).collect()}
    assert got == {"week": (1, 3, 33.33), "month": (0, 3, 0.0), "year": (0, 3, 0.0)}


def test_empty_tables_give_one_row_with_null_metric(spark):
    r, a = tables(spark, [], [])
    row = ret.retention(r, a, "week").first()
    assert (row.target, row.total, row.metric_pct) == (0, 0, None)
    assert ret.user_counts(r, a).first().asDict() == {"registered_users": 0, "loading_users": 0, "both_users": 0, "all_users": 0}


def test_count_distinct_users(spark):
    r, _ = tables(spark, [(1, "2020-12-31T22:22:22"), (2, "2020-12-31T22:22:22"), (1, "2020-12-31T22:22:22")], [])
    assert ret.count_distinct_users(r).first()[0] == 2
    assert ret.count_distinct_users(r.limit(0)).first()[0] == 0


def test_bad_period_and_keys_raise(spark):
    r, a = tables(spark, [], [])
    with pytest.raises(ValueError):
        ret.retention(r, a, "day")
    with pytest.raises(ValueError):
        ret.retention(r, a, "month", keys="label")


def test_next_week_matches_is_many_to_many(spark):
    regs = [(1, "2024-03-04"), (1, "2024-03-04"), (1, "2024-03-05")]
    loads = [(1, "2024-03-12"), (1, "2024-03-13"), (1, "2024-03-13"), (1, "2024-03-20")]
    r, a = tables(spark, regs, loads)
    rows = ret.next_week_matches(r, a).collect()
    assert len(rows) == 3 * 3
    assert {x.week_start for x in rows} == {dt.date(2024, 3, 11)}


def test_date_range_keeps_next_week_after_end(spark):
    regs = [(1, "2024-06-30T12:00:00"), (2, "2023-12-31"), (3, "2024-01-01")]
    loads = [(1, "2024-07-02"), (2, "2024-01-02"), (3, "2024-01-20")]
    r, a = tables(spark, regs, loads)
    row = ret.retention_weekly_date_range(r, a, dt.date(2024, 1, 1), dt.date(2024, 6, 30)).first()
    assert (row.target, row.total, row.metric_pct) == (1, 2, 50.0)


users = st.integers(min_value=1, max_value=6)
days = st.dates(min_value=dt.date(2020, 12, 1), max_value=dt.date(2021, 2, 15)).map(lambda d: d.isoformat())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(regs=st.lists(st.tuples(users, days), max_size=8), loads=st.lists(st.tuples(users, days), max_size=12))
def test_properties_against_brute_force(spark, regs, loads):
    r, a = tables(spark, regs, loads)
    got = {x.period: (x.target, x.total) for x in ret.retention_counts(r, a).collect()}

    def key(period, d, nxt):
        d = dt.date.fromisoformat(d)
        if period == "week":
            start = d - dt.timedelta(days=d.weekday())
            return start + dt.timedelta(days=7) if nxt else start
        if period == "month":
            m = d.year * 12 + d.month - 1 + (1 if nxt else 0)
            return (m // 12, m % 12)
        if period == "year":
            return d.year + (1 if nxt else 0)
        d2 = d + dt.timedelta(days=7) if nxt else d
        return (d2.year, d2.isocalendar()[1])

    total = len({u for u, _ in regs} | {u for u, _ in loads})
    for period in ret.ALL_PERIODS:
        target = len({u for u, rd in regs for v, ld in loads if u == v and key(period, ld, False) == key(period, rd, True)})
        assert got[period] == (target, total)
    # Repeating every row changes nothing.
    r2, a2 = tables(spark, regs + regs, loads + loads)
    assert {x.period: (x.target, x.total) for x in ret.retention_counts(r2, a2).collect()} == got
