"""Batch rate limiting: accept an event only if the cooldown of the key's last accepted event has expired.

Acceptance depends on all earlier events, but a hot key must not be scanned by a single task. Each event is
modelled as an interval (stored in `hops`) from its `ts` to `free_at`, when its cooldown ends. That time is
the only state carried into a time block, so each block computes its final `free_at` for every possible first
interval. The results are also intervals, and are solved recursively in blocks sixteen times as long.
Once their start states are known, all blocks select their events independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skirmish.functions.clock import floor_div
from skirmish.scratch import store

_EVENTS_PER_BLOCK = 16


def throttle(events: DataFrame, keys: Sequence[str], cooldown_ms: int) -> DataFrame:
    """Return the accepted events, each with the number of events its cooldown suppressed as `nb_suppressed`.

    `events` must have at most one row per key and `ts`, so no row at any recursion level holds more than
    sixteen cooldowns' worth of events. Suppressed events do not extend the cooldown.
    """
    intervals = events.select(*keys, "ts", (col("ts") + cooldown_ms).alias("free_at"))
    blocks = _with_block_start_state(
        intervals, keys, _EVENTS_PER_BLOCK * cooldown_ms, cooldown_ms
    )

    def count_suppressed(position: Column) -> Column:
        return struct(
            _event_at(position)["ts"].alias("ts"),
            (_event_at(position)["resume"] - position - 1).alias("suppressed"),
        )

    carryover_count = struct(
        (col("free_at") - cooldown_ms).alias("ts"), col("first").alias("suppressed")
    )
    local_counts = transform(_accepted_positions(col("first")), count_suppressed)
    counts = when(
        col("first") > 0, array_append(local_counts, carryover_count)
    ).otherwise(local_counts)
    return (
        blocks.select(*keys, inline(counts))
        .groupBy(*keys, "ts")
        .agg(F.sum("suppressed").alias("nb_suppressed"))
    )


def _with_block_start_state(
    intervals: DataFrame, keys: Sequence[str], block_ms: int, cooldown_ms: int
) -> DataFrame:
    """Return each block's `hops`, its inherited `free_at`, and the position of its `first` accepted interval."""
    block_start = col("_block") * block_ms
    # Recurse only on the few blocks whose last cooldown crosses the boundary. After any other, `free_at` is null.
    crosses_boundary = element_at("hops", -1)["free_at"] > block_start + block_ms
    blocks = store(
        _group_into_blocks(intervals, keys, block_ms),
        chained=F.min(when(crosses_boundary, col("_block"))) < F.max("_block"),
    )
    if not blocks.metrics["chained"]:
        return blocks.rows.withColumns(
            {"free_at": lit(None).cast("long"), "first": lit(0)}
        )

    def merge_intervals(first_position: Column) -> Column:
        return struct(
            _event_at(first_position)["ts"].alias("ts"),
            _event_at(element_at(_accepted_positions(first_position), -1))[
                "free_at"
            ].alias("free_at"),
        )

    candidate_starts = sequence(
        lit(0), least(_count_before(block_start + cooldown_ms), size("hops") - 1)
    )
    merged_intervals = blocks.rows.filter(crosses_boundary).select(
        *keys, inline(transform(candidate_starts, merge_intervals))
    )
    accepted_intervals = _with_block_start_state(
        merged_intervals, keys, _EVENTS_PER_BLOCK * block_ms, cooldown_ms
    ).select(*keys, inline(transform(_accepted_positions(col("first")), _event_at)))
    start_states = accepted_intervals.select(
        *keys, (floor_div("ts", block_ms) + 1).alias("_block"), "free_at"
    )
    return blocks.rows.join(start_states, ["_block", *keys], "left").withColumn(
        "first", _count_before(col("free_at"))
    )


def _group_into_blocks(
    intervals: DataFrame, keys: Sequence[str], block_ms: int
) -> DataFrame:
    """Collect each block's intervals in time order. `resume` is the position of the next eligible interval."""
    endpoints = [
        struct(col(name).alias("at"), lit(name == "ts").alias("begins"))
        for name in ("ts", "free_at")
    ]
    running_window = Window.partitionBy("_block", *keys).orderBy("at", "begins")
    return (
        intervals.select(
            "*", floor_div("ts", block_ms).alias("_block"), inline(array(*endpoints))
        )
        .withColumn("resume", count_if("begins").over(running_window).cast("int"))
        .filter(~col("begins"))
        .groupBy("_block", *keys)
        .agg(sort_array(collect_list(struct("ts", "free_at", "resume"))).alias("hops"))
    )


def _event_at(position: Column) -> Column:
    return get("hops", position)


def _count_before(cutoff_ts: Column) -> Column:
    return size(F.filter("hops", lambda interval: interval["ts"] < cutoff_ts))


def _accepted_positions(first_position: Column) -> Column:
    """Return the positions of a block's accepted intervals, starting from `first_position`."""
    steps = sequence(lit(1), least(size("hops"), lit(_EVENTS_PER_BLOCK)))
    positions = aggregate(
        steps,
        array(first_position),
        lambda acc, _: array_append(acc, _event_at(element_at(acc, -1))["resume"]),
    )
    return F.filter(positions, lambda position: position < size("hops"))
