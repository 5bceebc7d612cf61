"""Alert frequency, cooldown and per-player notification metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from skirmish.functions.clock import MINUTE_MS, utc_date
from skirmish.game.curation import dedupe_alerts, distinct_encounters, with_calendar
from skirmish.operators.sequences import sessionize, trailing_counts
from skirmish.operators.throttle import throttle

EPISODE_GAP_MS = MINUTE_MS
COOLDOWN_MS = MINUTE_MS

_DEVICE_PAIR_COLUMNS = ("device_a", "device_b")


def alerts_per_weekday_hour(alerts: DataFrame) -> DataFrame:
    """Count encounters by day of week and hour, including each hour's total across all days."""
    return (
        with_calendar(distinct_encounters(alerts))
        .groupBy("dow", "hour", "is_weekend")
        .agg(
            count("*").alias("nb_alerts"),
            count_distinct(utc_date("ts")).alias("nb_dates"),
        )
        .withColumn("hour_alerts", F.sum("nb_alerts").over(Window.partitionBy("hour")))
        .select("dow", "hour", "is_weekend", "nb_alerts", "hour_alerts", "nb_dates")
    )


def encounter_episodes(
    alerts: DataFrame, max_gap_ms: int = EPISODE_GAP_MS
) -> DataFrame:
    """Sessionize alerts by device pair, returning one row per episode of continuous proximity."""
    episodes = sessionize(
        dedupe_alerts(alerts),
        _DEVICE_PAIR_COLUMNS,
        max_gap_ms,
        nb_alerts=(F.sum, lit(1)),
        min_distance_m=(F.min, "distance_m"),
        opening=(F.min, struct("ts", "faction_a", "faction_b")),
    )
    return episodes.select(
        *_DEVICE_PAIR_COLUMNS,
        "start_ts",
        "end_ts",
        "nb_alerts",
        "min_distance_m",
        "opening.faction_a",
        "opening.faction_b"
    )


def apply_alert_cooldown(
    alerts: DataFrame, cooldown_ms: int = COOLDOWN_MS
) -> DataFrame:
    """Throttle alerts per device pair, dropping those within the cooldown of the last retained alert."""
    return throttle(distinct_encounters(alerts), _DEVICE_PAIR_COLUMNS, cooldown_ms)


def notification_load(alerts: DataFrame) -> DataFrame:
    """Compute each player's daily notification count, distinct opponents and peak notifications per minute."""
    opponent = when(col("device_id") == col("device_a"), col("device_b")).otherwise(
        col("device_a")
    )
    notifications = (
        alerts.select("id", "ts", *_DEVICE_PAIR_COLUMNS)
        .distinct()
        .withColumn("device_id", explode(array_distinct(array(*_DEVICE_PAIR_COLUMNS))))
        .select("device_id", "ts", nullif(opponent, col("device_id")).alias("opponent"))
    )
    date = utc_date("ts").alias("date")
    daily_counts = notifications.groupBy("device_id", date).agg(
        count("*").alias("nb_notifications"),
        count_distinct("opponent").alias("nb_opponents"),
    )
    daily_peaks = (
        trailing_counts(notifications, ["device_id"], MINUTE_MS)
        .groupBy("device_id", date)
        .agg(F.max("nb_trailing").alias("peak_per_minute"))
    )
    return daily_counts.join(daily_peaks, ["device_id", "date"])
