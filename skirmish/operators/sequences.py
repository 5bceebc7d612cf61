"""Operators over each key's time-ordered rows: lag, as-of join, sessionization and runs.

A window partitioned by key alone would put a device with a third of the table's rows into one task. To
avoid this skew, these operators split each key's history into time blocks, process them independently,
and pass only boundary data between blocks. Timestamps are epoch milliseconds in the `ts` column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from skirmish.functions import ColumnOrName
from skirmish.functions.clock import HOUR_MS, MINUTE_MS, floor_div

type Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

# An hour fits in one task if a key has at most one row per millisecond. Otherwise use shorter blocks.
_SHORT_BLOCK_MS = 5 * MINUTE_MS
# A collected set cannot spill to disk, so limit its block to 1.2 million possible timestamps.
_SET_BLOCK_MS = 20 * MINUTE_MS


def _assign_block(df: DataFrame, order: str, block: int) -> DataFrame:
    return df.withColumn("_block", floor_div(order, block))


def _replicate_to_later_blocks(
    df: DataFrame, lookback_ms: int, block_ms: int = HOUR_MS
) -> DataFrame:
    """Assign each row to its block and replicate it to later blocks that start within `lookback_ms` of it."""
    blocks = sequence(
        floor_div("ts", block_ms), floor_div(col("ts") + lookback_ms, block_ms)
    )
    return df.withColumn("_block", explode(blocks))


def _drop_replicated_rows(
    df: DataFrame, order: str = "ts", block: int = HOUR_MS
) -> DataFrame:
    return df.filter(col("_block") == floor_div(order, block)).drop("_block")


def _dedupe_block_timestamps(
    replicated_df: DataFrame, keys: Sequence[str], block_ms: int
) -> DataFrame:
    """Return each block's distinct timestamps and the latest one replicated to it, partitioned by block and key.

    Like `distinct`, this deduplicates map-side, but it shares its shuffle with the downstream window.
    """
    is_original = col("_block") == floor_div("ts", block_ms)
    distinct_ts = collect_set(when(is_original, col("ts")))
    last_replica_ts = F.max(when(~is_original, col("ts")))
    blocks = replicated_df.groupBy("_block", *keys).agg(
        array_append(distinct_ts, last_replica_ts).alias("ts")
    )
    return blocks.withColumn("ts", explode("ts")).filter(col("ts").isNotNull())


def with_recent(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_gap_ms: int,
    depth: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Add `prev_ts` and `prev_<column>` from the key's previous row, if it is at most `max_gap_ms` older.

    A greater `depth` adds `prev2_*` and so on from earlier rows, where the n-th may be at most
    n * `max_gap_ms` older. Each key must have at most one row per `ts`, unless `distinct` is set,
    which first reduces the input to distinct keys and timestamps.
    """
    if distinct and (columns or depth > 1):
        raise ValueError("distinct times have no other columns, and look back one step")
    block_ms = _SET_BLOCK_MS if distinct else HOUR_MS
    replicated_df = _replicate_to_later_blocks(df, depth * max_gap_ms, block_ms)
    if distinct:
        replicated_df = _dedupe_block_timestamps(replicated_df, keys, block_ms)
    block_window = Window.partitionBy("_block", *keys).orderBy("ts")
    lag_columns = {}
    for offset in range(1, depth + 1):
        prefix = "prev" if offset == 1 else f"prev{offset}"
        is_recent = (
            col("ts") - lag("ts", offset).over(block_window) <= offset * max_gap_ms
        )
        for name in ("ts", *columns):
            lag_columns[f"{prefix}_{name}"] = when(
                is_recent, lag(name, offset).over(block_window)
            )
    return _drop_replicated_rows(replicated_df.withColumns(lag_columns), block=block_ms)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str = "ts",
    block: int = HOUR_MS,
) -> DataFrame:
    """Add `prev_<order>` and `prev_<column>` from the key's previous row, with no lookback limit.

    Each block's last row is replicated to the key's next block. Each key must have at most one row per `order`.
    """
    source_columns = (order, *columns)
    blocked_df = _assign_block(df, order, block)
    boundary_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*(max_by(name, order).alias(name) for name in source_columns))
        .withColumn(
            "_block", lead("_block").over(Window.partitionBy(*keys).orderBy("_block"))
        )
        .filter(col("_block").isNotNull())
    )
    block_window = Window.partitionBy("_block", *keys).orderBy(order)
    lag_columns = {
        f"prev_{name}": lag(name).over(block_window) for name in source_columns
    }
    lagged_df = blocked_df.unionByName(
        boundary_df, allowMissingColumns=True
    ).withColumns(lag_columns)
    return _drop_replicated_rows(lagged_df, order, block)


def with_latest(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], max_age_ms: int
) -> DataFrame:
    """As-of join: add the key's most recent fact in [`ts - max_age_ms`, `ts`] as the struct `latest`.

    Both sides are merged in time order, so the cost is linear however many facts fall in the interval.
    """
    fact_struct = struct(*(name for name in facts.columns if name not in keys))
    replicated_facts = _replicate_to_later_blocks(
        facts.select(*keys, "ts", fact_struct.alias("_fact")),
        max_age_ms,
        _SHORT_BLOCK_MS,
    )
    merged_df = _assign_block(df, "ts", _SHORT_BLOCK_MS).unionByName(
        replicated_facts, allowMissingColumns=True
    )
    is_left_row = col("_fact").isNull()
    running_window = (
        Window.partitionBy("_block", *keys)
        .orderBy("ts", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_recent = col("ts") - col("latest.ts") <= max_age_ms
    return (
        merged_df.withColumn(
            "latest", last("_fact", ignorenulls=True).over(running_window)
        )
        .filter(is_left_row)
        .select(*df.columns, when(is_recent, col("latest")).alias("latest"))
    )


def trailing_counts(df: DataFrame, keys: Sequence[str], window_ms: int) -> DataFrame:
    """Return one row per key and `ts`, with the key's row count in (`ts - window_ms`, `ts`] as `nb_trailing`."""
    block_window = Window.partitionBy("_block", *keys).orderBy("ts")

    def count_up_to(offset_ms: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, offset_ms)
        return coalesce(F.sum("count").over(frame), lit(0))

    # Spark recomputes a sliding frame for every row, but updates an expanding frame in constant time.
    counts_df = _replicate_to_later_blocks(df.groupBy(*keys, "ts").count(), window_ms)
    trailing_df = counts_df.withColumn(
        "nb_trailing", count_up_to(0) - count_up_to(-window_ms)
    )
    return _drop_replicated_rows(trailing_df).drop("count")


def sessionize(
    df: DataFrame, keys: Sequence[str], max_gap_ms: int, **measures: Measure
) -> DataFrame:
    """Aggregate each key's rows into sessions, starting a new one after any gap above `max_gap_ms`.

    Returns the keys, a 1-based `session_no`, `start_ts`, `end_ts` and the `measures`. A measure pairs a
    function that can re-aggregate its own results (sum, min or max) with its input. A slot of
    `max_gap_ms` cannot contain a session boundary, so rows are pre-aggregated per slot.
    """
    measures = {"start_ts": (F.min, "ts"), "end_ts": (F.max, "ts"), **measures}
    slots = df.groupBy(*keys, floor_div("ts", max_gap_ms).alias("_slot")).agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in measures.items())
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    continues_session = col("start_ts") - lag("end_ts").over(key_window) <= max_gap_ms
    return (
        slots.withColumn(
            "session_no",
            F.sum(when(continues_session, 0).otherwise(1)).over(key_window),
        )
        .groupBy(*keys, "session_no")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_break: Sequence[str] = (),
    max_gap_ms: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null `value_col`.

    A gap above `max_gap_ms` also ends a run. Returns the keys, the value, `start_ts`, `end_ts`,
    `nb_rows`, the previous run's value as `previous`, and the next run's start as `next_ts`.
    """

    def continues_run(window: Window, start_col: str, end_col: str) -> Column:
        same_value = lag(value_col).over(window) == col(value_col)
        return (
            same_value
            if max_gap_ms is None
            else same_value & (col(start_col) - lag(end_col).over(window) <= max_gap_ms)
        )

    def assign_run_id(is_continuation: Column, window: Window) -> Column:
        return F.sum(when(is_continuation, 0).otherwise(1)).over(window)

    block_window = Window.partitionBy("_block", *keys)
    row_window = block_window.orderBy("ts", *tie_break)
    run_window = block_window.orderBy("_piece")
    partial_runs = (
        _assign_block(df, "ts", _SHORT_BLOCK_MS if tie_break else HOUR_MS)
        .withColumn(
            "_piece", assign_run_id(continues_run(row_window, "ts", "ts"), row_window)
        )
        .groupBy("_block", *keys, "_piece", value_col)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("nb_rows"),
        )
        .withColumns(
            {
                "previous": lag(value_col).over(run_window),
                "next_ts": lead("start_ts").over(run_window),
            }
        )
    )

    # Only a block's first and last partial runs can cross a boundary. They share one window partition
    # per key (null `_lane`), while the complete runs between them stay partitioned by block.
    is_first_in_block = col("_piece") == 1
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_block", "_piece")
    numbered_runs = partial_runs.withColumn(
        "_lane", when(~is_first_in_block & col("next_ts").isNotNull(), col("_block"))
    ).withColumns(
        {
            "previous": coalesce("previous", lag(value_col).over(merge_window)),
            "next_ts": coalesce("next_ts", lead("start_ts").over(merge_window)),
            "_run": assign_run_id(
                is_first_in_block & continues_run(merge_window, "start_ts", "end_ts"),
                merge_window,
            ),
        }
    )
    return (
        numbered_runs.groupBy(*keys, "_lane", "_run", value_col)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("nb_rows").alias("nb_rows"),
            min_by("previous", "_block").alias("previous"),
            max_by("next_ts", "_block").alias("next_ts"),
        )
        .drop("_lane", "_run")
    )
