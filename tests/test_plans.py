"""Physical plans: pruned scans, pushed filters, no Python in batch jobs, few shuffles."""

import pytest

from eventlens.operators.events import rejected_events, split_events
from eventlens.plans import blocks, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_retention_reads_two_columns_and_shuffles_twice(spark, sf0001):
    df = reports.retention_weekly(spark, sf0001)
    physical = plan_text(df)
    assert "ArrowEvalPython" not in physical and "BatchEvalPython" not in physical
    explained = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = df._jdf.queryExecution().explainString(explained)
    assert formatted.count("hashpartitioning") == 2
    assert "ReadSchema: struct<time:timestamp,initiator_id:bigint>" in formatted


def test_ingest_prefilter_reaches_the_scan(spark, sf0001):
    reg = split_events(reports.event_log(spark, sf0001))["registered"]
    explained = reg._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = reg._jdf.queryExecution().explainString(explained)
    assert "StringContains(line,registered)" in formatted
    assert "ReadSchema: struct<line:string>" in formatted


def test_date_range_filters_reach_the_scan(spark, sf0001):
    df = reports.retention_weekly_date_range(spark, sf0001)
    explained = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = df._jdf.queryExecution().explainString(explained)
    assert "GreaterThanOrEqual(date,2024-01-01)" in formatted
    assert "LessThanOrEqual(date,2024-06-30)" in formatted


def test_batch_reports_run_no_python(spark, sf0001):
    for name in ("user_activity_summary", "parse_event_log", "dedupe_event_log", "retention_all_periods", "cohort_retention_weekly"):
        physical = plan_text(getattr(reports, name)(spark, sf0001))
        assert "Python" not in physical, name


@pytest.mark.parametrize(
    "job",
    [
        reports.parse_event_log, reports.unknown_event_types, reports.ingest_file_audit, reports.late_arriving_events,
        blocks.split_events, blocks.read_raw_events, blocks.filter_event_type, blocks.project_registered, blocks.derive_event_date,
    ],
)
def test_each_line_is_parsed_once(spark, sf0001, job):
    assert plan_text(job(spark, sf0001)).lower().count("parsejson") == 1


def test_recovery_parses_only_lines_that_spell_a_stored_event(spark, sf0001):
    physical = plan_text(rejected_events(reports.event_log(spark, sf0001)))
    assert all("Contains(lower(line#" in physical and f"), {event})" in physical for event in ("registered", "app_loaded"))


@pytest.mark.parametrize("job", [reports.dedupe_event_log, reports.duplicate_event_rows])
def test_nearly_distinct_rows_are_dealt_out_before_they_are_aggregated(spark, sf0001, job):
    physical = plan_text(job(spark, sf0001))
    # from the scan upwards: no aggregate before the first shuffle
    scans = physical.split("FileScan")[:-1]
    for above in scans:
        assert "Aggregate" not in above.rpartition("REBALANCE_PARTITIONS")[2]
        assert "REBALANCE_PARTITIONS" in above
