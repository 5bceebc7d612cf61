"""Predict each player's position at their next report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, least, lit, sqrt, struct

from skirmish.functions.clock import DAY_MS, SECOND_MS
from skirmish.functions.geo import to_degrees, to_xyz
from skirmish.game.curation import fixes
from skirmish.models.holdout import Holdout, arrival_day
from skirmish.operators.sequences import with_recent

MIN_STEP_MS = 10 * SECOND_MS
MAX_STEP_MS = 20 * SECOND_MS
ERROR_CAP_M = 100.0

# Upper bounds of the step length buckets: standing, strolling, walking, ..., a GPS spike.
_STEP_BUCKETS_M = (4.0, 8.0, 16.0, 32.0, 64.0, 300.0)
# Fractions of the last step to extrapolate: 0 keeps the position, 1 repeats the step, and -1 reverts a spike.
_MOMENTUM_CANDIDATES = (-1.0, -0.5, -0.25, 0.0, 0.25, 0.5, 0.7, 0.8, 0.9, 1.0)
_AXES = ("x", "y", "z")


def predict_next_position(readings: DataFrame) -> DataFrame:
    """Predict the next position for each test-week GPS fix that follows a regular reporting interval.

    The prediction extrapolates the last step, scaled by a momentum coefficient. Momentum is fitted on
    earlier weeks for each combination of the last two step length buckets, by minimising the capped
    distance error.
    """
    cutoff = Holdout.of(readings, arrival_day()).test_day * DAY_MS

    train_tracks = _build_tracks(readings.filter(col("ts") < cutoff), depth=3)
    examples = train_tracks.filter(
        _is_regular_interval("", "prev_") & _is_regular_interval("prev_", "prev2_")
    )

    def evaluate_momentum(momentum: float) -> Column:
        error_m = _distance(
            _point_columns(""), _extrapolate("prev_", "prev2_", lit(momentum))
        )
        cost = F.sum(least(error_m, lit(ERROR_CAP_M)))
        return struct(
            cost.alias("cost"),
            lit(abs(momentum)).alias("boldness"),
            lit(momentum).alias("momentum"),
        )

    # One row per pair of buckets, so the model is always small enough to broadcast.
    model = examples.groupBy(
        _step_bucket_id("prev_", "prev2_", "prev3_").alias("situation")
    ).agg(
        least(*map(evaluate_momentum, _MOMENTUM_CANDIDATES))["momentum"].alias(
            "momentum"
        )
    )

    test_tracks = _build_tracks(
        readings.filter(col("ts") >= cutoff - 2 * MAX_STEP_MS), depth=2
    )
    latitude, longitude = to_degrees(
        *_extrapolate("", "prev_", coalesce("momentum", lit(0.0)))
    )
    return (
        test_tracks.filter((col("ts") >= cutoff) & _is_regular_interval("", "prev_"))
        .withColumn("situation", _step_bucket_id("", "prev_", "prev2_"))
        .join(broadcast(model), "situation", "left")
        .select(
            "device_id",
            "ts",
            latitude.alias("next_latitude"),
            longitude.alias("next_longitude"),
        )
    )


def _build_tracks(readings: DataFrame, depth: int) -> DataFrame:
    points = fixes(readings).withColumns(dict(zip(_AXES, to_xyz(), strict=True)))
    return with_recent(points, ["device_id"], _AXES, MAX_STEP_MS, depth)


def _point_columns(prefix: str) -> list[Column]:
    return [col(prefix + axis) for axis in _AXES]


def _distance(end: list[Column], start: list[Column]) -> Column:
    return sqrt(sum((a - b) ** 2 for a, b in zip(end, start, strict=True)))


def _extrapolate(prefix: str, prev_prefix: str, momentum: Column) -> list[Column]:
    return [
        a + momentum * (a - b)
        for a, b in zip(
            _point_columns(prefix), _point_columns(prev_prefix), strict=True
        )
    ]


def _is_regular_interval(prefix: str, prev_prefix: str) -> Column:
    return (col(f"{prefix}ts") - col(f"{prev_prefix}ts")).between(
        MIN_STEP_MS, MAX_STEP_MS
    )


def _step_bucket_id(prefix: str, prev_prefix: str, prev2_prefix: str) -> Column:
    """Encode the length buckets of the last two steps as one integer. A null step has its own bucket."""

    def bucketize(end_prefix: str, start_prefix: str) -> Column:
        length = _distance(_point_columns(end_prefix), _point_columns(start_prefix))
        return coalesce(
            1 + sum((length > limit).cast("int") for limit in _STEP_BUCKETS_M), lit(0)
        )

    return bucketize(prefix, prev_prefix) * (len(_STEP_BUCKETS_M) + 2) + bucketize(
        prev_prefix, prev2_prefix
    )
