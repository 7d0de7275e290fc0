"""Approximate distinct counts with mergeable HyperLogLog sketches.

Exact distinct counts need every id to meet its copies in one place; a sketch
is a few kilobytes per group, merges across tasks and days, and trades a small,
bounded error for much less shuffle and memory on very large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.metrics import pct_half_up
from eventlens.operators.retention import period_key
from eventlens.functions.periods import utc_date

# log2 of HLL buckets: 2^14 buckets give about 0.8% standard error.
SKETCH_LG_K = 14


def _ids(df: DataFrame) -> DataFrame:
    return df.where(F.col("initiator_id").isNotNull()).select("initiator_id")


def approx_total_users(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Estimated distinct users in either table."""
    ids = _ids(registered).unionByName(_ids(app_loaded))
    return ids.agg(F.hll_sketch_estimate(F.hll_sketch_agg("initiator_id", SKETCH_LG_K)).alias("approx_users"))


def approx_daily_active_users(app_loaded: DataFrame) -> DataFrame:
    """Per non-null date: estimated distinct users and exact loads."""
    loads = app_loaded.where(F.col("date").isNotNull())
    return loads.groupBy("date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("initiator_id", SKETCH_LG_K)), F.lit(0)).alias("approx_users"),
        F.count(F.lit(1)).alias("loads"),
    )


def daily_user_sketches(app_loaded: DataFrame) -> DataFrame:
    """One mergeable distinct-user sketch per non-null date: (date, sketch)."""
    loads = app_loaded.where(F.col("date").isNotNull())
    return loads.groupBy("date").agg(F.hll_sketch_agg("initiator_id", SKETCH_LG_K).alias("sketch"))


def rolling_active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimated distinct users over the trailing ``days`` days for each sketched date.

    Each day's sketch is sent to the ``days`` windows that contain it and the
    sketches of a window are unioned; only dates that have a sketch are reported.
    """
    spread = sketches.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("window_end"),
        "sketch",
    )
    merged = spread.groupBy("window_end").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    present = sketches.select(F.col("date").alias("window_end"))
    return merged.join(present, "window_end", "left_semi").select(
        F.col("window_end").alias("date"), F.hll_sketch_estimate("sketch").alias("approx_users")
    )


def store_daily_sketches(app_loaded: DataFrame, path: str) -> DataFrame:
    """Write each date's sketch to ``path`` and read them back; windows of any length need only these."""
    daily_user_sketches(app_loaded).write.parquet(path)
    return app_loaded.sparkSession.read.parquet(path)


def approx_retention_weekly(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """Calendar-week retention with sketch-based distinct user counts.

    Matching keys are found exactly with one aggregation on (user, week); the
    matched and all users are then counted by sketches, which skips the exact
    per-user shuffle of the exact metric.
    """
    def side(df: DataFrame, registration: bool) -> DataFrame:
        return df.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull()).select(
            "initiator_id",
            period_key("week", utc_date("time"), registration).alias("key"),
            F.lit(registration).alias("is_reg"),
        )

    keyed = side(registered, True).unionByName(side(app_loaded, False))
    matched = (
        keyed.groupBy("initiator_id", "key")
        .agg(F.bool_or("is_reg").alias("r"), F.bool_or(~F.col("is_reg")).alias("l"))
        .where(F.col("r") & F.col("l"))
    )
    everyone = _ids(registered).unionByName(_ids(app_loaded)).select("initiator_id", F.lit(False).alias("matched"))
    rows = matched.select("initiator_id", F.lit(True).alias("matched")).unionByName(everyone)
    sketch_of = lambda flag: F.hll_sketch_agg(F.when(F.col("matched") == flag, F.col("initiator_id")), SKETCH_LG_K)
    both = rows.agg(
        F.coalesce(F.hll_sketch_estimate(sketch_of(True)), F.lit(0)).alias("approx_target"),
        F.coalesce(F.hll_sketch_estimate(sketch_of(False)), F.lit(0)).alias("approx_total"),
    )
    return both.select(
        F.lit("week").alias("period"),
        "approx_target",
        "approx_total",
        pct_half_up("approx_target", "approx_total").alias("approx_metric_pct"),
    )
