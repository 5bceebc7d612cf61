"""Stay point detection: find the segments of a track that remain near their starting point.

The start of a run depends on all earlier points, but a hot key must not be scanned by a single task. Each
track is therefore split into fixed-size blocks, and each block is scanned with an estimate of its inherited
anchor. Estimates are corrected from earlier blocks, and only blocks whose estimate changed are rescanned,
until convergence. Most tracks fit in one block, and a stationary track converges in two passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    count_if,
    element_at,
    first,
    inline,
    lag,
    last,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from skirmish.functions.clock import HOUR_MS, floor_div
from skirmish.functions.geo import haversine_m
from skirmish.operators.running import with_running_total
from skirmish.scratch import store

BLOCK_POINTS = 65_536


def detect_stays(
    points: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    max_gap_ms: int,
    min_duration_ms: int,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return runs lasting at least `min_duration_ms`, with `start_ts`, `end_ts`, `count` and anchor coordinates.

    `points` has one `latitude` and `longitude` per key and `ts`. A run's first point is its anchor. A point
    starts a new run if it is at least `radius_m` from the anchor, or over `max_gap_ms` after the previous point.
    """
    block_keys = [*keys, "block"]
    track_window = Window.partitionBy(*keys).orderBy("block")
    blocks = store(
        with_running_total(points, keys, "ts", lit(1), HOUR_MS)
        .groupBy(
            *keys, floor_div(col("running_total") - 1, block_points).alias("block")
        )
        .agg(
            sort_array(collect_list(struct("ts", "latitude", "longitude"))).alias(
                "points"
            )
        )
    )
    runs = _detect_runs(radius_m, max_gap_ms, min_duration_ms)
    initial_run = _run(col("points")[0], col("points")[0]["ts"], 0)
    scanned_df = (
        blocks.rows.withColumn("inherited", initial_run)
        .withColumn("runs", runs)
        .drop("points")
    )

    last_run = element_at("runs", -1)
    local_anchor = when((size("runs") > 1) | (col("block") == 0), last_run["anchor"])
    anchor = last(local_anchor, ignorenulls=True).over(
        track_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_run = when(
        col("block") > 0, _run(anchor, lag(last_run["end_ts"]).over(track_window), 0)
    ).otherwise(col("inherited"))
    is_stale = col("due") != col("inherited")
    previous_pass = None
    while True:
        current_pass = store(
            scanned_df.withColumn("due", expected_run), stale=count_if(is_stale)
        )
        if previous_pass:
            previous_pass.release()
        if not current_pass.metrics["stale"]:
            break
        stale_df = (
            current_pass.rows.filter(is_stale)
            .select(*block_keys, col("due").alias("inherited"))
            .join(blocks.rows, block_keys)
        )
        scanned_df = (
            current_pass.rows.filter(~is_stale)
            .drop("due")
            .unionByName(stale_df.withColumn("runs", runs).drop("points"))
        )
        previous_pass = current_pass
    blocks.release()
    return (
        current_pass.rows.select(*keys, inline("runs"))
        .groupBy(*keys, col("anchor.ts").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("count").alias("count"),
            *(
                first(f"anchor.{name}").alias(name)
                for name in ("latitude", "longitude")
            ),
        )
        .filter(col("end_ts") - col("start_ts") >= min_duration_ms)
    )


def _run(anchor: Column, end_ts: Column, count: Column | int) -> Column:
    return struct(
        anchor.alias("anchor"), end_ts.alias("end_ts"), lit(count).alias("count")
    )


def _detect_runs(radius_m: float, max_gap_ms: int, min_duration_ms: int) -> Column:
    """Split a block's `points` into runs, keeping its part of the `inherited` run, any stays, and the last run."""

    def add_point(state: Column, point: Column) -> Column:
        closed_runs = state["ended"]
        open_run = state["open"]
        anchor = open_run["anchor"]
        distance = haversine_m(
            anchor["latitude"],
            anchor["longitude"],
            point["latitude"],
            point["longitude"],
        )
        should_keep = (size(closed_runs) == 0) | (
            open_run["end_ts"] - anchor["ts"] >= min_duration_ms
        )
        extended_state = struct(
            closed_runs.alias("ended"),
            _run(anchor, point["ts"], open_run["count"] + 1).alias("open"),
        )
        new_run_state = struct(
            when(should_keep, array_append(closed_runs, open_run))
            .otherwise(closed_runs)
            .alias("ended"),
            _run(point, point["ts"], 1).alias("open"),
        )
        return when(
            (point["ts"] - open_run["end_ts"] <= max_gap_ms) & (distance < radius_m),
            extended_state,
        ).otherwise(new_run_state)

    initial_state = struct(
        array_repeat("inherited", 0).alias("ended"), col("inherited").alias("open")
    )
    return aggregate(
        "points",
        initial_state,
        add_point,
        lambda state: array_append(state["ended"], state["open"]),
    )
