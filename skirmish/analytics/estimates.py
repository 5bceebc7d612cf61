"""Feed monitoring with sketches and compact aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from skirmish.functions.clock import (
    HOUR_MS,
    timestamp_to_utc_date,
    delay_ms,
    interval_start,
    utc_date,
    utc_hour,
)
from skirmish.game.curation import filter_valid_positions

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
# A device is a heavy hitter if it sends at least 1/N of a day's readings.
HEAVY_HITTER_SHARE_DENOMINATOR = 200

_PERCENTILES = (50, 95, 99)


def device_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of device IDs for each date and hour."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("device_id"), SKETCH_PRECISION)
    hourly_groups = filter_valid_positions(readings).groupBy(
        utc_date("ts").alias("date"), utc_hour("ts").alias("hour")
    )
    return hourly_groups.agg(sketch.alias("sketch"))


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per hour of day, per date and overall from `device_sketches` output.

    Sketches for the same hour from different batches can be appended without merging them first.
    """
    grain = (
        when(grouping("hour") == 0, "hour")
        .when(grouping("date") == 0, "date")
        .otherwise("all")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.groupingSets([["hour"], ["date"], []], "date", "hour")
        .agg(grain.alias("grain"), estimate.alias("active_devices"))
        .select("grain", "date", "hour", "active_devices")
    )


def estimate_arrival_delay(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the delay from event time to arrival, per arrival hour."""
    quantiles = [percent / 100 for percent in _PERCENTILES]
    return (
        readings.filter(col("ts").isNotNull())
        .groupBy(interval_start("received_at", HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("nb_readings"),
            percentile_approx(
                delay_ms("received_at"), quantiles, PERCENTILE_ACCURACY
            ).alias("delays"),
        )
        .select(
            "hour_start",
            "nb_readings",
            *(
                col("delays")[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_devices(readings: DataFrame) -> DataFrame:
    """Find the devices that send at least 0.5% of a day's readings.

    Partial aggregation reduces the data to one row per device and day before the shuffle, so exact
    counts cost no more than a sketch would.
    """
    device_counts = (
        readings.filter(col("device_id").isNotNull())
        .groupBy(timestamp_to_utc_date("received_at").alias("date"), "device_id")
        .agg(count("*").alias("nb_readings"))
    )
    # Small enough to broadcast: one row per date.
    daily_totals = broadcast(
        device_counts.groupBy("date").agg(F.sum("nb_readings").alias("day_readings"))
    )
    return device_counts.join(daily_totals, "date").filter(
        col("nb_readings") * HEAVY_HITTER_SHARE_DENOMINATOR >= col("day_readings")
    )
