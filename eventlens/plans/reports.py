"""Report jobs over a folder of tables.

Each job takes a session and a folder holding ``registered.parquet``,
``app_loaded.parquet`` and ``event_log.parquet`` (any subset it needs) and
returns a lazy DataFrame. Times are read and compared as UTC instants; dates
are UTC dates however the session time zone is set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.metrics import retention_summary_text
from eventlens.functions.parsing import parse_event_log as _parse_event_log
from eventlens.functions.parsing import parse_lines
from eventlens.operators import activity, approx, cohorts, journeys, prediction, quality, retention
from eventlens.operators.events import stored_event_candidates
from eventlens.session import fresh_dir
from eventlens.sources.tables import read_event_log, read_event_table


def registered(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_table(spark, f"{folder.rstrip('/')}/registered.parquet", "registered")


def app_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_table(spark, f"{folder.rstrip('/')}/app_loaded.parquet", "app_loaded")


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_log(spark, f"{folder.rstrip('/')}/event_log.parquet")


def _both(spark: SparkSession, folder: str):
    return registered(spark, folder), app_loaded(spark, folder)


# Retention metrics


def retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of users loading in the calendar week right after a registration week."""
    return retention.retention(*_both(spark, folder), period="week")


def retention_weekly_label(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly retention on the legacy year-and-ISO-week text keys."""
    return retention.retention(*_both(spark, folder), period="week", keys="label")


def retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of users loading in the calendar month right after a registration month."""
    return retention.retention(*_both(spark, folder), period="month")


def retention_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of users loading in the calendar year right after a registration year."""
    return retention.retention(*_both(spark, folder), period="year")


def retention_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The metric for week, week_label, month and year from one scan of each table."""
    return retention.retention_counts(*_both(spark, folder), retention.ALL_PERIODS)


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """The printed retention line per period, in the legacy report wording."""
    counts = retention.retention_counts(*_both(spark, folder), ["week", "month", "year"])
    return counts.select("period", retention_summary_text("target", "total").alias("summary"))


def retention_weekly_date_range(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """Next-calendar-week retention of users registering between start and end."""
    return retention.retention_weekly_date_range(*_both(spark, folder), start, end)


def user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Registered, loading, both and all distinct users."""
    return retention.user_counts(*_both(spark, folder))


def next_week_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Load/registration pairs where the load is in the calendar week after the registration."""
    return retention.next_week_matches(*_both(spark, folder))


def week_key_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose calendar-week and label-week retention flags differ."""
    return retention.week_key_discrepancies(*_both(spark, folder))


# Cohorts and returns


def cohort_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention_weekly(*_both(spark, folder))


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention_monthly(*_both(spark, folder))


def retention_curve_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_curve_weekly(*_both(spark, folder))


def rolling_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.rolling_retention_weekly(*_both(spark, folder))


def time_to_first_return(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.time_to_first_return(*_both(spark, folder))


def retention_by_channel_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_by_channel_weekly(*_both(spark, folder))


def retention_by_campaign_weekly(spark: SparkSession, folder: str) -> DataFrame:
    lines = stored_event_candidates(event_log(spark, folder))
    return cohorts.retention_by_campaign_weekly(parse_lines(lines, keep=[]))


def registrations_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.registrations_funnel_daily(*_both(spark, folder))


def approx_return_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.return_time_quantiles(*_both(spark, folder))


# Activity


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_active_users(app_loaded(spark, folder))


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity.weekly_active_users(app_loaded(spark, folder))


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity.monthly_active_users(app_loaded(spark, folder))


def stickiness_dau_mau(spark: SparkSession, folder: str) -> DataFrame:
    return activity.stickiness_dau_mau(app_loaded(spark, folder))


def registrations_by_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.registrations_by_channel_daily(registered(spark, folder))


def loads_by_device_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.loads_by_device_daily(app_loaded(spark, folder))


def new_vs_returning_loads_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.new_vs_returning_loads_daily(*_both(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_activity_summary(*_both(spark, folder))


def top_users_by_loads(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_users_by_loads(app_loaded(spark, folder), 100)


def first_registration_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return activity.first_registration_per_user(registered(spark, folder))


# Data quality


def repeat_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeat_registrations(registered(spark, folder))


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_event_rows(*_both(spark, folder))


def loads_without_registration(spark: SparkSession, folder: str) -> DataFrame:
    return quality.loads_without_registration(*_both(spark, folder))


def loads_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    return quality.loads_before_registration(*_both(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(*_both(spark, folder))


def event_period_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.event_period_keys(*_both(spark, folder))


def parse_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line that is one JSON object, typed, of any event type."""
    return _parse_event_log(event_log(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_summary(event_log(spark, folder))


def unknown_event_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_event_types(event_log(spark, folder))


def ingest_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingest_file_audit(event_log(spark, folder))


def late_arriving_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arriving_events(event_log(spark, folder))


def dedupe_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_event_log(event_log(spark, folder))


# Approximate counts


def approx_total_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_total_users(*_both(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_active_users(app_loaded(spark, folder))


def approx_rolling_7day_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated users of the trailing seven days, from one stored sketch for each date."""
    return approx.rolling_active_users(approx.store_daily_sketches(app_loaded(spark, folder), fresh_dir(spark, "sketches")), 7)


def approx_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_retention_weekly(*_both(spark, folder))


# Journeys


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits in the raw log, separated by half an hour without an event."""
    return journeys.user_sessions(event_log(spark, folder))


def weekly_user_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: users new, kept, back after a pause, and gone."""
    return journeys.weekly_user_growth(app_loaded(spark, folder))


def retention_by_early_action(spark: SparkSession, folder: str) -> DataFrame:
    """Next-week retention of new users with and without each action of their first week."""
    return journeys.retention_by_early_action(event_log(spark, folder))


def predict_next_week_return(spark: SparkSession, folder: str) -> DataFrame:
    """How likely users registered since July 2024 are to load the app in the following week."""
    return prediction.predict_next_week_return(*_both(spark, folder))


def unreadable_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw user ids that cannot be read as a number."""
    return quality.unreadable_user_ids(event_log(spark, folder))


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which action follows which within a visit, and where visits end."""
    return journeys.event_transitions(event_log(spark, folder))


def fill_missing_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable log line with its device type, or else the one its user last reported."""
    path = fresh_dir(spark, "parsed-lines")
    _parse_event_log(event_log(spark, folder)).select("line_id", "event", "initiator_id", "time", "device_type").write.parquet(path)
    return journeys.fill_missing_devices(spark.read.parquet(path), app_loaded(spark, folder))


def log_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that clients really send, by type, with their first and last arrival."""
    return quality.log_field_profile(event_log(spark, folder))


def retention_weekly_history(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly retention metric as of the end of every past week."""
    return retention.retention_weekly_history(*_both(spark, folder))


def retention_by_device_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_by_device_weekly(*_both(spark, folder))


def retention_by_registration_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_by_registration_weekday(*_both(spark, folder))


def return_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of new users who return within each number of days, recent users weighed fairly."""
    return cohorts.return_time_curve(*_both(spark, folder))
