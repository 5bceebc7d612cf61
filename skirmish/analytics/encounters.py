"""Device proximity analytics, recomputed from the readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from skirmish.functions.clock import floor_div, utc_date
from skirmish.functions.geo import midpoint
from skirmish.game.curation import READING_KEY, fixes, filter_geolocated_readings
from skirmish.game.detection import opposing_pairs, round_start
from skirmish.operators.proximity import HOT_CELL_ROWS, has_hot_cell, pairs_within
from skirmish.operators.ranking import keep_first_per_key
from skirmish.rules import ALERT_RADIUS_M, REPORT_INTERVAL_MS
from skirmish.scratch import materialize, store

SEARCH_RADIUS_M = 500.0
SWEEP_RADII_M = (10, 25, 50, 100, 200)
COLOCATION_RADIUS_M = 5.0
MIN_COLOCATED_INTERVALS = 8

_MILLIMETRE = 0.001
_DEVICE_PAIR_COLUMNS = ["device_a", "device_b"]
_WORD_BITS = 64


def _report_interval() -> Column:
    return floor_div("ts", REPORT_INTERVAL_MS).alias("interval")


def event_time_alerts(
    readings: DataFrame, radius_m: float = ALERT_RADIUS_M
) -> DataFrame:
    """Pair opponents' GPS fixes that are close in distance and event time, regardless of arrival time.

    `same_round` indicates whether the live detector, which pairs by arrival time, could have matched them.
    """
    deduped_fixes = materialize(
        filter_geolocated_readings(readings, "faction")
        .groupBy(*READING_KEY)
        .agg(
            F.min(struct("latitude", "longitude", "faction")).alias("fix"),
            F.min("received_at").alias("arrival"),
        )
        .select(*READING_KEY, "fix.*", round_start("arrival"))
    )
    return opposing_pairs(
        deduped_fixes, radius_m, close=("ts", REPORT_INTERVAL_MS)
    ).select(
        "device_a",
        "ts_a",
        "device_b",
        "ts_b",
        "faction_a",
        "faction_b",
        midpoint("latitude_a", "latitude_b").alias("latitude"),
        midpoint("longitude_a", "longitude_b").alias("longitude"),
        "distance_m",
        (col("round_start_a") == col("round_start_b")).alias("same_round"),
    )


def nearest_opponent(readings: DataFrame, crowd_rows: int = HOT_CELL_ROWS) -> DataFrame:
    """For each fix, find the nearest opponent within 500 m in the same interval and count those in alert range.

    If there are hot cells, the alert radius is searched first. This resolves most fixes in dense areas
    with about 1% of the candidate pairs, and only the unmatched fixes need the full search radius.
    """
    all_fixes = materialize(fixes(readings, "faction").select("*", _report_interval()))
    if has_hot_cell(all_fixes, SEARCH_RADIUS_M, ["interval"], crowd_rows):
        # Pad the radius to include opponents that tie, after millimetre rounding, with one just inside it.
        first_pass = materialize(
            _find_nearest_opponents(
                all_fixes, all_fixes, ALERT_RADIUS_M + 2 * _MILLIMETRE, crowd_rows
            )
        )
        is_matched = col("nb_in_range") > 0
        unmatched = first_pass.filter(~is_matched).select(*all_fixes.columns)
        result = first_pass.filter(is_matched).unionByName(
            _find_nearest_opponents(unmatched, all_fixes, SEARCH_RADIUS_M, crowd_rows)
        )
    else:
        result = _find_nearest_opponents(all_fixes, all_fixes, SEARCH_RADIUS_M, None)
    return result.select(
        "device_id",
        "ts",
        "nearest.opponent_id",
        "nearest.opponent_faction",
        "nearest.distance_m",
        "nb_in_range",
    )


def _find_nearest_opponents(
    query_fixes: DataFrame,
    all_fixes: DataFrame,
    radius_m: float,
    crowd_rows: int | None,
) -> DataFrame:
    """Add the `nearest` opponent within the radius (null if none) and `nb_in_range` to each query fix."""
    candidates = pairs_within(
        query_fixes,
        all_fixes,
        radius_m,
        same=["interval"],
        differ=["faction", "device_id"],
        crowd_rows=crowd_rows,
    ).withColumnsRenamed({"ts_a": "ts", "device_id_a": "device_id"})
    ranking_key = struct(
        floor(col("distance_m") * 1000 + 0.5).alias("millimetres"),
        col("device_id_b").alias("opponent_id"),
        "ts_b",
        col("faction_b").alias("opponent_faction"),
        "distance_m",
    )
    in_range_opponent = when(col("distance_m") < ALERT_RADIUS_M, col("device_id_b"))
    nearest_per_fix = candidates.groupBy(*READING_KEY).agg(
        F.min(ranking_key).alias("nearest"),
        count_distinct(in_range_opponent).alias("nb_in_range"),
    )
    return query_fixes.join(nearest_per_fix, list(READING_KEY), "left").fillna(
        0, ["nb_in_range"]
    )


def alert_radius_sweep(
    readings: DataFrame, radii_m: Sequence[int] = SWEEP_RADII_M
) -> DataFrame:
    """Count the alerts, pairs and devices for each candidate radius, using one join at the largest radius.

    Identical readings are grouped before the join, and their counts are multiplied to avoid enumerating every alert.
    """
    position_counts = readings.groupBy(
        round_start("received_at"), "device_id", "faction", "latitude", "longitude"
    ).count()
    pairs = opposing_pairs(materialize(position_counts), max(radii_m), ["round_start"])
    alert_count = col("count_a") * col("count_b")
    alert_cols = {radius: f"alerts_{radius}" for radius in radii_m}
    per_pair = pairs.groupBy(*_DEVICE_PAIR_COLUMNS).agg(
        *(
            F.sum(when(col("distance_m") < radius, alert_count)).alias(name)
            for radius, name in alert_cols.items()
        )
    )
    # Attribute each pair to `device_a` only, so one more groupBy yields all three metrics.
    is_device_a = col("device_id") == col("device_a")

    def aggregate_device_metrics(name: str) -> Column:
        attributed_alerts = when(is_device_a, col(name))
        is_involved = count(name) > 0
        return struct(
            F.sum(attributed_alerts).alias("alerts"),
            count(attributed_alerts).alias("pairs"),
            is_involved.alias("is_involved"),
        )

    def aggregate_totals(radius: int, name: str) -> Column:
        return struct(
            lit(radius).alias("radius_m"),
            coalesce(F.sum(f"{name}.alerts"), lit(0)).alias("nb_alerts"),
            coalesce(F.sum(f"{name}.pairs"), lit(0)).alias("nb_pairs"),
            count_if(f"{name}.is_involved").alias("nb_devices"),
        )

    return (
        per_pair.withColumn("device_id", explode(array(*_DEVICE_PAIR_COLUMNS)))
        .groupBy("device_id")
        .agg(
            *(
                aggregate_device_metrics(name).alias(name)
                for name in alert_cols.values()
            )
        )
        .agg(
            array(
                *(aggregate_totals(radius, name) for radius, name in alert_cols.items())
            ).alias("sweep")
        )
        .select(inline("sweep"))
    )


def devices_carried_together(readings: DataFrame) -> DataFrame:
    """Find repeatedly co-located device pairs and the share of their common intervals spent together."""
    geolocated = filter_geolocated_readings(readings).select(
        _report_interval(), "device_id", "ts", "latitude", "longitude"
    )
    positions = materialize(
        keep_first_per_key(
            geolocated, ["interval", "device_id"], ["ts", "latitude", "longitude"]
        )
    )
    colocated_pairs = store(
        pairs_within(
            positions,
            positions,
            COLOCATION_RADIUS_M,
            same=["interval"],
            ascending=["device_id"],
        )
        .groupBy(
            col("device_id_a").alias("device_a"), col("device_id_b").alias("device_b")
        )
        .agg(
            count("*").alias("nb_together"),
            count_distinct(utc_date("ts_a")).alias("nb_dates"),
        )
        .filter(col("nb_together") >= MIN_COLOCATED_INTERVALS)
    )
    return (
        colocated_pairs.rows.join(
            _count_common_intervals(
                colocated_pairs.rows.select(*_DEVICE_PAIR_COLUMNS), positions
            ),
            _DEVICE_PAIR_COLUMNS,
        )
        .withColumn("together_share", col("nb_together") / col("nb_common"))
        .drop("nb_common")
    )


def _count_common_intervals(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Count the intervals in which both devices of a pair reported, as `nb_common`.

    Presence is encoded as a bitmap of 64-bit words, and each pair joins its smaller bitmap first. This
    avoids replicating the bitmap of an always-active device once per partner.
    """
    paired_devices = pairs.select(
        explode(array(*_DEVICE_PAIR_COLUMNS)).alias("device_id")
    )
    bitmaps = (
        positions.join(paired_devices, "device_id", "left_semi")
        .groupBy("device_id", floor_div("interval", _WORD_BITS).alias("word"))
        .agg(
            bit_or(expr(f"shiftleft(1L, int(pmod(`interval`, {_WORD_BITS})))")).alias(
                "bits"
            )
        )
    )
    bitmaps = materialize(bitmaps)
    sizes = bitmaps.groupBy("device_id").count()
    pairs_with_sizes = pairs.join(sizes.toDF("device_a", "size_a"), "device_a").join(
        sizes.toDF("device_b", "size_b"), "device_b"
    )
    devices_by_size = when(
        col("size_a") <= col("size_b"), array(*_DEVICE_PAIR_COLUMNS)
    ).otherwise(array(*_DEVICE_PAIR_COLUMNS[::-1]))
    return (
        pairs_with_sizes.select(
            *_DEVICE_PAIR_COLUMNS,
            devices_by_size[0].alias("quiet"),
            devices_by_size[1].alias("busy"),
        )
        .join(bitmaps.toDF("quiet", "word", "quiet_bits"), "quiet")
        .join(bitmaps.toDF("busy", "word", "busy_bits"), ["busy", "word"])
        .groupBy(*_DEVICE_PAIR_COLUMNS)
        .agg(
            F.sum(bit_count(col("quiet_bits").bitwiseAND(col("busy_bits")))).alias(
                "nb_common"
            )
        )
    )
