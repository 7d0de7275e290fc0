"""Approximate reports stay within their stated error of the exact values."""

import math

import duckdb
import pytest

from eventlens.plans import reports


def exact(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("registered", "app_loaded"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def within(got, want, rel):
    return abs(got - want) <= rel * want


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_total_users(spark, folder):
    want = exact(
        "SELECT count(DISTINCT u) FROM (SELECT initiator_id u FROM registered UNION ALL SELECT initiator_id FROM app_loaded)", folder
    )[0][0]
    got = reports.approx_total_users(spark, folder).first().approx_users
    assert within(got, want, 0.05)


def test_approx_daily_active_users(spark, folder):
    want = dict(
        (d, (u, n))
        for d, u, n in exact(
            "SELECT date, count(DISTINCT initiator_id), count(*) FROM app_loaded WHERE date IS NOT NULL GROUP BY date", folder
        )
    )
    got = {r.date: (r.approx_users, r.loads) for r in reports.approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(want)
    for d, (u, n) in want.items():
        assert got[d][1] == n and within(got[d][0], u, 0.05)


def test_approx_rolling_7day_active_users(spark, folder):
    want = dict(
        exact(
            """SELECT d.date, count(DISTINCT a.initiator_id) FROM (SELECT DISTINCT date FROM app_loaded WHERE date IS NOT NULL) d
               JOIN app_loaded a ON a.date BETWEEN d.date - 6 AND d.date GROUP BY d.date""",
            folder,
        )
    )
    got = {r.date: r.approx_users for r in reports.approx_rolling_7day_active_users(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(within(got[d], want[d], 0.05) for d in want)


def test_approx_retention_weekly(spark, folder):
    exact_row = reports.retention_weekly(spark, folder).first()
    row = reports.approx_retention_weekly(spark, folder).first()
    assert row.period == "week"
    assert within(row.approx_target, exact_row.target, 0.05)
    assert within(row.approx_total, exact_row.total, 0.05)
    assert within(row.approx_metric_pct, exact_row.metric_pct, 0.10)


def test_approx_return_time_quantiles(spark, folder):
    ttr = [r.ms_to_return for r in reports.time_to_first_return(spark, folder).collect() if r.ms_to_return is not None]
    ttr.sort()
    row = reports.approx_return_time_quantiles(spark, folder).first()
    assert row.users == len(ttr)
    for q, got in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
        target = math.ceil(q * len(ttr))
        hours = [v / 3_600_000 for v in ttr]
        ranks = [i + 1 for i, v in enumerate(hours) if abs(v - got) < 1e-9]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(ttr)
