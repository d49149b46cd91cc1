"""Forecasts of daily trips per pickup zone, for planning where taxis are needed.

A linear model weighs what is known before a month begins: a zone's mean trips per day so far, its
mean on the same weekday, and its mean in the month before.  It learns the weights from earlier
months, each seen from its own beginning.  Trips are counted once per zone and day; everything
after that is as small as zones times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.partitioned import stored
from farebox.session import configure, work_path
from farebox.sources import tables

HISTORY_START = dt.date(2024, 1, 1)
FEATURES = ["mean_so_far", "weekday_mean", "last_month_mean"]


def zone_days(trips: DataFrame, zones: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """(locationid, trip_date, trips) for every zone and each UTC day of ``[first, end)``, 0 where none was picked up.

    A zone listed twice counts once, and one without an id is left out.
    """
    since, until = (F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc)) for day in (first, end))
    picked = trips.where((F.col("tpep_pickup_datetime") >= since) & (F.col("tpep_pickup_datetime") < until))
    counts = picked.groupBy(F.col("PULocationID").alias("locationid"), F.to_date("tpep_pickup_datetime").alias("trip_date")).agg(F.count("*").alias("trips"))
    days = F.explode(F.sequence(F.lit(first), F.lit(end - dt.timedelta(days=1))))
    calendar = zones.where("locationid is not null").select("locationid").distinct().select("locationid", days.alias("trip_date"))
    return calendar.join(counts, ["locationid", "trip_date"], "left").fillna(0, ["trips"])


def with_features(days: DataFrame) -> DataFrame:
    """``days`` from the second month on, with ``FEATURES`` that hold nothing of the day's own month or later."""
    days = days.withColumns({"month": F.expr("12 * year(trip_date) + month(trip_date)"), "weekday": F.weekday("trip_date")})
    cells = days.groupBy("locationid", "month", "weekday").agg(F.sum("trips").alias("trips"), F.count("*").alias("days"))
    zone = Window.partitionBy("locationid").orderBy("month")
    weekday = Window.partitionBy("locationid", "weekday").orderBy("month")
    before = Window.unboundedPreceding, -1

    def mean(window: Window) -> Column:
        return F.sum("trips").over(window) / F.sum("days").over(window)

    known = cells.select(
        "locationid", "month", "weekday",
        mean(zone.rangeBetween(*before)).alias("mean_so_far"),
        mean(weekday.rangeBetween(*before)).alias("weekday_mean"),
        mean(zone.rangeBetween(-1, -1)).alias("last_month_mean"),
    )
    return days.join(known.where("mean_so_far is not null"), ["locationid", "month", "weekday"])


def train(days: DataFrame) -> PipelineModel:
    """Fit the weights to the days of ``with_features``."""
    regression = LinearRegression(featuresCol="features", labelCol="trips", predictionCol="predicted", solver="normal", regParam=1e-6)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(days)


def forecast(model: PipelineModel, days: DataFrame) -> DataFrame:
    """(locationid, trip_date, predicted_trips, actual_trips); a prediction is never below 0."""
    predicted = F.greatest(F.col("predicted"), F.lit(0.0)).alias("predicted_trips")
    return model.transform(days).select("locationid", "trip_date", predicted, F.col("trips").alias("actual_trips"))


def forecast_month(trips: DataFrame, zones: DataFrame, month: dt.date, model_dir: str, history_start: dt.date = HISTORY_START) -> DataFrame:
    """Forecast the month that begins on ``month`` from the trips since ``history_start``.

    The model is saved at ``model_dir``, for ``PipelineModel.load`` and :func:`forecast`.  Two whole
    months of history are needed: one to learn from and one before it.
    """
    if month < (history_start.replace(day=1) + dt.timedelta(days=62)).replace(day=1):
        raise ValueError(f"{month} has less than two months of history since {history_start}")
    end = (month + dt.timedelta(days=31)).replace(day=1)
    days = stored(with_features(zone_days(trips, zones, history_start, end)), work_path(trips.sparkSession, "demand_days"))
    train(days.where(F.col("trip_date") < F.lit(month))).write().overwrite().save(model_dir)
    return forecast(PipelineModel.load(model_dir), days.where(F.col("trip_date") >= F.lit(month)))


def run_forecast_zone_demand(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Yellow trips per zone and day of December 2024, forecast from the months before."""
    configure(spark)
    return forecast_month(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir), month, work_path(spark, "ml", "demand_model"))
