"""How likely new users are to come back, from what they do in their first week."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.periods import utc_date, week_start
from eventlens.operators.activity import first_registration_times

FEATURES = ["loads", "days", "hours_left", "hours_quiet", "pace"]


def first_week_activity(registered: DataFrame, app_loaded: DataFrame) -> DataFrame:
    """One row per registered user: the week of the first registration and what the user did until its end.

    ``returned`` tells whether a load lies in the week after. Loads are reduced
    to one row for each user and week before they meet the users.
    """
    timed = app_loaded.where(F.col("initiator_id").isNotNull() & F.col("time").isNotNull())
    weekly = timed.groupBy("initiator_id", week_start(utc_date("time")).alias("week"), utc_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.max("time").alias("last"))
    weekly = weekly.groupBy("initiator_id", "week").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"), F.max("last").alias("last"))
    first = first_registration_times(registered).withColumn("week", week_start(utc_date("first")))
    after = weekly.select("initiator_id", F.date_sub("week", 7).alias("week"), F.lit(1.0).alias("returned"))
    joined = first.join(weekly, ["initiator_id", "week"], "left").join(after, ["initiator_id", "week"], "left")
    end = F.unix_seconds(F.timestamp_seconds(F.unix_date(F.date_add("week", 7)) * F.lit(86400)))
    hours = lambda time: (end - F.unix_seconds(time)) / 3600
    left, loads = hours("first"), F.log1p(F.coalesce("n", F.lit(0)))
    return joined.select(
        "initiator_id",
        F.col("week").alias("registration_week"),
        loads.alias("loads"),
        F.coalesce("days", F.lit(0)).cast("double").alias("days"),
        (left / 168).alias("hours_left"),
        F.coalesce(hours("last") / 168, F.lit(1.0)).alias("hours_quiet"),
        (loads / F.log1p(1 + left / 24)).alias("pace"),
        F.coalesce("returned", F.lit(0.0)).alias("returned"),
    )


def predict_next_week_return(registered: DataFrame, app_loaded: DataFrame, since: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """The probability that a user registered in the week of ``since`` or later loads the app in the week after.

    A logistic regression learns only from rows timed before ``since``, from
    users whose next week had ended by then. One made-up user who returned and
    one who did not, without activity, keep it defined where there is no history.
    """
    border = F.timestamp_seconds(F.unix_date(F.lit(since)) * F.lit(86400))
    past = [table.where(F.col("time") < border) for table in (registered, app_loaded)]
    known = first_week_activity(*past).where(F.date_add("registration_week", 14) <= F.lit(since)).select(*FEATURES, "returned")
    neutral = registered.sparkSession.createDataFrame([(*[0.0] * len(FEATURES), returned) for returned in (0.0, 1.0)], known.schema)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=1e-4).fit(vectors.transform(known.union(neutral)))
    asked = first_week_activity(registered, app_loaded).where(F.col("registration_week") >= F.lit(since))
    scored = model.transform(vectors.transform(asked))
    return scored.select("initiator_id", "registration_week", vector_to_array("probability")[1].alias("probability"))
