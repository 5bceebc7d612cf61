"""Forecast hourly message volume for the coming week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    unix_millis,
    when,
)

from skirmish.functions.clock import HOUR_MS, floor_div, is_weekend, utc_date, utc_hour
from skirmish.models.holdout import WEEK_DAYS, Holdout
from skirmish.scratch import materialize

# Days of history at which a day type's observed level or hourly shape has the same weight as its prior.
LEVEL_PRIOR_DAYS = 1.0
SHAPE_PRIOR_DAYS = 10.0


def forecast_hourly_load(readings: DataFrame) -> DataFrame:
    """Return the `actual` and `forecast` load for each hour of the test week.

    The forecast is the average hourly profile, scaled to the weekday or weekend level and weighted
    towards that day type's own profile as history grows. After the initial aggregation, only one row
    per calendar hour is processed.
    """
    hourly_counts = materialize(
        readings.groupBy(
            floor_div(unix_millis("received_at"), HOUR_MS).alias("id")
        ).count()
    )
    holdout = Holdout.of(hourly_counts, floor_div("id", 24))
    first_day = min(holdout.first_day, holdout.test_day)
    end_day = holdout.test_day + WEEK_DAYS
    start_ms = col("id") * HOUR_MS
    hours = (
        readings.sparkSession.range(first_day * 24, end_day * 24)
        .join(hourly_counts, "id", "left")
        .select(
            floor_div("id", 24).alias("day"),
            utc_date(start_ms).alias("date"),
            utc_hour(start_ms).alias("hour"),
            coalesce("count", lit(0)).alias("actual"),
        )
        .withColumn("is_weekend", is_weekend("date"))
    )
    train_load = when(
        col("day").between(holdout.first_day, holdout.test_day - 1), col("actual")
    )

    def mean(*partition_cols: str) -> Column:
        return coalesce(
            avg(train_load).over(Window.partitionBy(*partition_cols)), lit(0.0)
        )

    train_days = count(train_load).over(Window.partitionBy("is_weekend", "hour"))

    def shrink(observed: Column, prior: Column | float, prior_days: float) -> Column:
        return (train_days * observed + prior_days * prior) / (train_days + prior_days)

    level = shrink(
        coalesce(try_divide(mean("is_weekend"), mean()), lit(1.0)),
        1.0,
        LEVEL_PRIOR_DAYS,
    )
    forecast = shrink(
        mean("is_weekend", "hour"), level * mean("hour"), SHAPE_PRIOR_DAYS
    )
    has_readings = F.max("actual").over(Window.partitionBy()) > 0
    return (
        hours.withColumns({"forecast": forecast, "has_readings": has_readings})
        .filter(col("has_readings") & (col("day") >= holdout.test_day))
        .select("date", "hour", "actual", "forecast")
    )
