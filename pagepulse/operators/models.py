"""Learned and forecast views of account activity.

* ``bot_account_classifier`` scores every named account's chance of being a
  bot from its activity alone (volume, spread over domains and hours, title
  shapes, pace), with a gradient-boosted tree model from Spark ML.
* ``hourly_volume_forecast`` predicts the next day's creations per domain and
  hour as the mean of the same hour over all days of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagepulse.functions.time import hour_start

FEATURES = [
    "log_rows",
    "domains",
    "domain_share",
    "distinct_url_share",
    "hours_active",
    "days_active",
    "rows_per_active_hour",
    "namespace_share",
    "code_title_share",
    "mean_title_length",
    "night_share",
    "log_median_gap",
    "repeat_share",
]


def account_features(events: DataFrame) -> DataFrame:
    """Per named account (user_id other than 0): activity features and label.

    Features use neither ``user_is_bot`` nor ``user_text``; ``label`` is 1
    when any of the account's rows has the bot flag.  Gaps are taken between an
    account's distinct times within a day, so no sort grows with its rows.
    """
    named = events.filter(F.col("user_id") != 0)
    title = F.coalesce(F.col("page_title"), F.lit(""))
    in_day = Window.partitionBy("user_id", F.to_date("date")).orderBy("date")
    gap = F.unix_seconds("date") - F.unix_seconds(F.lag("date").over(in_day))
    times = named.select("user_id", "date").distinct().withColumn("gap", gap)
    gaps = times.groupBy("user_id").agg(F.percentile_approx("gap", 0.5).alias("median_gap"))
    per_user = named.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("domain").alias("domains"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct(hour_start(F.col("date"))).alias("hours_active"),
        F.count_distinct(F.to_date("date")).alias("days_active"),
        F.avg(title.contains(":").cast("double")).alias("namespace_share"),
        F.avg(title.rlike(r"^[A-Z]?[0-9]+$").cast("double")).alias("code_title_share"),
        F.avg(F.length(title).cast("double")).alias("mean_title_length"),
        F.avg((F.hour("date") < 6).cast("double")).alias("night_share"),
        F.count_distinct("seq").alias("deliveries"),
        F.max(F.coalesce(F.col("user_is_bot"), F.lit(False)).cast("int")).alias("label"),
    )
    return per_user.join(gaps, "user_id").select(
        "user_id",
        F.log1p("rows").alias("log_rows"),
        F.col("domains").cast("double").alias("domains"),
        (F.col("domains") / F.col("rows")).alias("domain_share"),
        (F.col("urls") / F.col("rows")).alias("distinct_url_share"),
        F.col("hours_active").cast("double").alias("hours_active"),
        F.col("days_active").cast("double").alias("days_active"),
        (F.col("rows") / F.col("hours_active")).alias("rows_per_active_hour"),
        "namespace_share",
        "code_title_share",
        "mean_title_length",
        "night_share",
        F.log1p(F.coalesce(F.col("median_gap").cast("double"), F.lit(86400.0))).alias("log_median_gap"),
        (1.0 - F.col("deliveries") / F.col("rows")).alias("repeat_share"),
        F.col("label").cast("double").alias("label"),
    )


def bot_account_classifier(events: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Bot score in [0, 1] for every named account, from its activity.

    The model trains on accounts with ``user_id % holdout_modulus != 0`` and
    scores all accounts, so the remaining ones measure held-out quality.
    """
    feats = account_features(events).cache()
    train = feats.filter(F.col("user_id") % holdout_modulus != 0)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            # Most accounts have one row, so deeper trees learn their noise.
            GBTClassifier(
                labelCol="label", featuresCol="features", maxIter=15, maxDepth=2, minInstancesPerNode=50, seed=7
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats)
    return scored.select(
        "user_id", vector_to_array("probability")[1].cast("double").alias("bot_score")
    )


def hourly_volume_forecast(events: DataFrame) -> DataFrame:
    """Next day's expected creations per domain and UTC hour.

    The forecast for an hour is the mean count of that hour of day over all days
    of the history, from its first to its last; hours without events count as
    zero.  The next day is the one after the history's last event.
    """
    first_day, last_day = events.agg(F.min(F.to_date("date")), F.max(F.to_date("date"))).first()
    if last_day is None:
        return events.sparkSession.createDataFrame([], "domain string, hour_start timestamp, forecast double")
    days = (last_day - first_day).days + 1
    counts = events.groupBy("domain", F.hour("date").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    next_day = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    grid = counts.select("domain").distinct().select(
        "domain", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    return grid.join(counts, ["domain", "hour"], "left").select(
        "domain",
        (F.lit(next_day) + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("hour_start"),
        (F.coalesce(F.col("n"), F.lit(0)) / F.lit(float(days))).alias("forecast"),
    )
