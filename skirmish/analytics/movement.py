"""Player movement analytics. A step is the segment between two consecutive GPS fixes of a device."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    when,
)

from skirmish.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, utc_date
from skirmish.functions.geo import haversine_m, map_cell
from skirmish.game.curation import fixes
from skirmish.operators.polyline import simplify
from skirmish.operators.sequences import with_previous, with_recent
from skirmish.operators.stays import detect_stays

# Steps over the duration limit are treated as signal gaps, and those over the speed limit as bad fixes.
MAX_STEP_MS = MINUTE_MS
MAX_SPEED_MPS = 50.0
MIN_JUMP_M = 500.0
TRACK_TOLERANCE_M = 25.0
STAY_RADIUS_M = 50.0
MAX_STAY_GAP_MS = 5 * MINUTE_MS
MIN_STAY_MS = 2 * MINUTE_MS

_COORDINATE_COLUMNS = ("latitude", "longitude")


def _with_step_metrics(fixes_with_prev: DataFrame) -> DataFrame:
    distance_m = haversine_m("prev_latitude", "prev_longitude", *_COORDINATE_COLUMNS)
    steps = fixes_with_prev.withColumns(
        {"step_m": distance_m, "step_ms": col("ts") - col("prev_ts")}
    )
    return steps.withColumn("speed_mps", col("step_m") / (col("step_ms") / SECOND_MS))


def compute_steps(readings: DataFrame) -> DataFrame:
    """Return each fix with `step_m`, `step_ms` and `speed_mps` from the previous fix, regardless of the time gap."""
    return _with_step_metrics(
        with_previous(fixes(readings), ["device_id"], _COORDINATE_COLUMNS)
    )


def compute_plausible_steps(readings: DataFrame) -> DataFrame:
    """Like `compute_steps`, but with null metrics for steps that exceed the duration or speed limit."""
    steps = _with_step_metrics(
        with_recent(fixes(readings), ["device_id"], _COORDINATE_COLUMNS, MAX_STEP_MS)
    )
    is_plausible = col("speed_mps") <= MAX_SPEED_MPS
    return steps.withColumns(
        {
            name: when(is_plausible, col(name))
            for name in ("step_m", "step_ms", "speed_mps")
        }
    )


def is_impossible_jump() -> Column:
    """Return whether a step exceeds both the jump distance and speed thresholds."""
    return (col("step_m") > MIN_JUMP_M) & (col("speed_mps") > MAX_SPEED_MPS)


def device_daily_distance(readings: DataFrame) -> DataFrame:
    """Compute distance travelled, tracked time and maximum speed per device and day."""
    return (
        compute_plausible_steps(readings)
        .groupBy("device_id", utc_date("ts").alias("date"))
        .agg(
            count("*").alias("nb_fixes"),
            count("step_m").alias("nb_steps"),
            coalesce(F.sum("step_m"), lit(0.0)).alias("distance_m"),
            coalesce(F.sum("step_ms"), lit(0)).alias("tracked_ms"),
            F.max("speed_mps").alias("max_speed_mps"),
        )
    )


def impossible_jumps(readings: DataFrame) -> DataFrame:
    """Find steps that suggest GPS spoofing, a bad fix, or an ID shared by multiple devices."""
    return (
        compute_steps(readings)
        .filter(is_impossible_jump())
        .withColumnsRenamed({"prev_ts": "from_ts", "step_m": "distance_m"})
        .select(
            "device_id",
            "ts",
            "from_ts",
            *_COORDINATE_COLUMNS,
            "distance_m",
            "speed_mps"
        )
    )


def cell_flows(readings: DataFrame) -> DataFrame:
    """Compute origin-destination flows between map cells: moves, distinct devices and net flow."""
    origin = array("from_y", "from_x")
    destination = array("to_y", "to_x")
    cell_pair_window = Window.partitionBy(
        least(origin, destination), greatest(origin, destination)
    )
    return (
        with_recent(fixes(readings), ["device_id"], _COORDINATE_COLUMNS, MAX_STEP_MS)
        .select(
            "device_id",
            map_cell("prev_latitude").alias("from_y"),
            map_cell("prev_longitude").alias("from_x"),
            map_cell("latitude").alias("to_y"),
            map_cell("longitude").alias("to_x"),
        )
        .filter((col("from_y") != col("to_y")) | (col("from_x") != col("to_x")))
        .groupBy("from_y", "from_x", "to_y", "to_x")
        .agg(
            count("*").alias("nb_moves"),
            count_distinct("device_id").alias("nb_devices"),
        )
        .withColumn(
            "net_moves", 2 * col("nb_moves") - F.sum("nb_moves").over(cell_pair_window)
        )
    )


def simplify_tracks(
    readings: DataFrame, tolerance_m: float = TRACK_TOLERANCE_M
) -> DataFrame:
    """Simplify each device's hourly track to the fixes needed to approximate it within `tolerance_m`."""
    return simplify(fixes(readings), ["device_id"], tolerance_m, HOUR_MS)


def stay_points(readings: DataFrame) -> DataFrame:
    """Detect stay points: at least two minutes within 50 m of an anchor fix, with no gap over five minutes."""
    stays = detect_stays(
        fixes(readings), ["device_id"], STAY_RADIUS_M, MAX_STAY_GAP_MS, MIN_STAY_MS
    )
    return stays.withColumnRenamed("count", "nb_fixes")
