"""Audits of stored alerts and combat results: reconciliation, latency and position validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, unix_millis, when

from skirmish.functions.clock import MINUTE_MS, utc_date
from skirmish.functions.geo import haversine_m
from skirmish.game.curation import ENCOUNTER_KEY, distinct_encounters, fixes
from skirmish.operators.running import distribution, exact_percentile
from skirmish.operators.sequences import with_latest
from skirmish.rules import ALERT_RADIUS_M, ANSWER_TARGET_MS, DETECTION_TARGET_MS

MAX_FIX_AGE_MS = MINUTE_MS


def reconcile_alerts_with_combats(alerts: DataFrame, combats: DataFrame) -> DataFrame:
    """Count distinct alerts, combats and winners per encounter and derive its reconciliation `state`."""
    alert_counts = alerts.groupBy(*ENCOUNTER_KEY).agg(
        count_distinct("id").alias("nb_alerts")
    )
    combat_counts = combats.groupBy(*ENCOUNTER_KEY).agg(
        count_distinct("id").alias("nb_combats"),
        count_distinct("winner_faction").alias("nb_winners"),
    )
    nb_alerts = col("nb_alerts")
    nb_combats = col("nb_combats")
    state = (
        when(nb_combats == 0, "unresolved")
        .when(nb_alerts == 0, "orphan")
        .when(col("nb_winners") > 1, "disputed")
        .when(nb_combats > nb_alerts, "surplus")
        .when(nb_combats < nb_alerts, "short")
        .otherwise("matched")
    )
    counts = alert_counts.join(combat_counts, list(ENCOUNTER_KEY), "full")
    return counts.fillna(0, ["nb_alerts", "nb_combats", "nb_winners"]).withColumn(
        "state", state
    )


def detection_latency(alerts: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the latency from an encounter to its first stored alert."""
    latencies = _earliest_created_at(alerts, "alert_ms").withColumn(
        "latency", col("alert_ms") - col("ts")
    )
    return _daily_latency_percentiles(latencies, DETECTION_TARGET_MS)


def resolution_latency(alerts: DataFrame, combats: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the latency from first alert to first result, for encounters with both."""
    resolved = _earliest_created_at(alerts, "alert_ms").join(
        _earliest_created_at(combats, "result_ms"), list(ENCOUNTER_KEY)
    )
    return _daily_latency_percentiles(
        resolved.withColumn("latency", col("result_ms") - col("alert_ms")),
        ANSWER_TARGET_MS,
    )


def _earliest_created_at(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy(*ENCOUNTER_KEY).agg(
        F.min(unix_millis("created_at")).alias(output_col)
    )


def _daily_latency_percentiles(latencies: DataFrame, target_ms: int) -> DataFrame:
    on_time_count = when(col("latency") <= target_ms, col("count")).otherwise(0)
    return (
        distribution(latencies.withColumn("date", utc_date("ts")), ["date"], "latency")
        .groupBy("date")
        .agg(
            F.sum("count").alias("nb_alerts"),
            *(
                exact_percentile("latency", percent).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ),
            F.max("latency").alias("max_ms"),
            (F.sum(on_time_count) / F.sum("count")).alias("on_time_share"),
        )
    )


def audit_alert_positions(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Validate each alert against both devices' latest GPS fixes from the preceding minute."""
    participants = distinct_encounters(alerts).withColumn(
        "device_id", explode(array("device_a", "device_b"))
    )
    participant_fixes = with_latest(
        participants, fixes(readings), ["device_id"], MAX_FIX_AGE_MS
    )

    def get_fix_field(side: str, field: str) -> Column:
        return F.max(
            when(col("device_id") == col(f"device_{side}"), col(f"latest.{field}"))
        )

    distance = col("fix_distance_m")
    verdict = when(distance.isNull(), "no_fix").when(
        distance < ALERT_RADIUS_M, "confirmed"
    )
    coordinates = [
        get_fix_field(side, field)
        for side in "ab"
        for field in ("latitude", "longitude")
    ]
    return (
        participant_fixes.groupBy(*ENCOUNTER_KEY)
        .agg(
            get_fix_field("a", "ts").alias("fix_ts_a"),
            get_fix_field("b", "ts").alias("fix_ts_b"),
            haversine_m(*coordinates).alias("fix_distance_m"),
        )
        .withColumn("verdict", verdict.otherwise("apart"))
    )
