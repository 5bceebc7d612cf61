"""Streaming jobs that track the latest state of each bracelet and detect silent devices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    every,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skirmish import schemas
from skirmish.functions.clock import timestamp_to_utc_date, delay_ms, floor_div
from skirmish.functions.geo import is_valid_coordinate
from skirmish.game.curation import filter_valid_positions
from skirmish.rules import MAX_CLOCK_OFFSET_MS, REPORT_INTERVAL_MS
from skirmish.scratch import MaterializedTable, store
from skirmish.session import run_in_parallel
from skirmish.sources.changelog import ChangeLog
from skirmish.sources.lake import Lake
from skirmish.sources.table import Table
from skirmish.streaming.batches import Batch, start_batches

STATE_BUCKETS = 16
SILENCE_THRESHOLD_US = 4 * REPORT_INTERVAL_MS * 1000

_NEVER_US = 2**62
_LAST_SEEN_SCHEMA = schemas.schema(
    device_id=schemas.TEXT,
    first_us=schemas.LONG,
    last_us=schemas.LONG,
    has_notice=schemas.BOOLEAN,
    bucket=schemas.INT,
)


def device_state(readings: DataFrame) -> DataFrame:
    """Return each device's latest faction, status and valid position by event time.

    Future-dated readings are ignored, because correctly timestamped readings could not supersede them.
    """
    newest_first = (-col("ts")).alias("age")
    return (
        filter_valid_positions(readings)
        .filter(delay_ms("received_at") >= -MAX_CLOCK_OFFSET_MS)
        .groupBy("device_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.min(struct(newest_first, "faction", "status")).alias("report"),
            F.min(
                when(
                    is_valid_coordinate(), struct(newest_first, "latitude", "longitude")
                )
            ).alias("fix"),
        )
        .select(
            "device_id",
            "first_ts",
            (-col("report.age")).alias("last_ts"),
            "report.faction",
            "report.status",
            (-col("fix.age")).alias("fix_ts"),
            "fix.latitude",
            "fix.longitude",
        )
    )


def start_device_state(
    readings: DataFrame, lake: Lake, every_s: float | None = None
) -> StreamingQuery:
    """Upsert state for only the devices seen in each micro-batch. The state is one row per device."""

    def upsert_batch(batch: Batch) -> None:
        lake.device_state.record(
            batch.number, batch.rows.withColumn("bucket", _state_bucket())
        )

    return start_batches(
        device_state(readings),
        lake.checkpoint("device-state"),
        upsert_batch,
        every_s,
        "update",
    )


def start_silence_watch(
    readings: DataFrame, lake: Lake, every_s: float | None = None
) -> StreamingQuery:
    """Open a silence notice when a device misses four reports, and close it when the device reports again.

    The latest arrival time across all devices serves as the current time. If late readings fall within a
    gap, for example from a lagging partition, its notice is withdrawn or trimmed to the remaining gap. Each
    micro-batch writes only the devices that it saw or detected as silent.
    """
    checkpoint = lake.checkpoint("silence-watch")
    last_seen = ChangeLog(
        Table(checkpoint / "last-heard", _LAST_SEEN_SCHEMA, ("bucket",)), ("device_id",)
    )

    def process_batch(batch: Batch) -> None:
        # A gap within a slot cannot exceed the threshold, so one row per device and slot suffices at any volume.
        activity = store(
            batch.rows.groupBy(
                "device_id", floor_div("heard_us", SILENCE_THRESHOLD_US).alias("slot")
            )
            .agg(
                F.min("heard_us").alias("first_us"), F.max("heard_us").alias("last_us")
            )
            .drop("slot"),
            now_us=greatest(
                F.max("last_us"), lit(batch.noted().get("now_us", -_NEVER_US))
            ),
        )
        batch.note(now_us=activity.metrics["now_us"])
        is_overdue = col("last_us") < activity.metrics["now_us"] - SILENCE_THRESHOLD_US
        affected_states = _affected_device_states(
            last_seen.read(before=batch.number), activity, is_overdue
        )
        gaps = _known_gaps(affected_states, lake.silence_notices, batch.number)
        timeline = store(_build_activity_timeline(activity.rows.dropna(), gaps)).rows
        devices = timeline.groupBy("device_id").agg(
            F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")
        )
        states = devices.withColumns(
            {"has_notice": is_overdue, "bucket": _state_bucket()}
        )
        run_in_parallel(
            lake.spark,
            notices=lambda: lake.silence_notices.record(
                batch.number, _build_silence_notices(timeline, is_overdue)
            ),
            last_heard=lambda: last_seen.record(batch.number, states),
        )

    arrivals = readings.select(
        "device_id", unix_micros("received_at").alias("heard_us")
    )
    return start_batches(arrivals, checkpoint, process_batch, every_s)


def _state_bucket() -> Column:
    return pmod(F.hash("device_id"), lit(STATE_BUCKETS))


def _affected_device_states(
    states: DataFrame, activity: MaterializedTable, is_overdue: Column
) -> MaterializedTable:
    """Return stored state for devices that are newly silent or in the batch (earliest arrival in `heard_us`)."""
    first_arrivals = activity.rows.groupBy("device_id").agg(
        F.min("first_us").alias("heard_us")
    )
    joined_df = states.join(
        broadcast(first_arrivals) if activity.is_small else first_arrivals,
        "device_id",
        "left",
    )
    return store(
        joined_df.filter(
            col("heard_us").isNotNull() | (is_overdue & ~col("has_notice"))
        ),
        late_us=F.min(when(col("heard_us") < col("last_us"), col("heard_us"))),
    )


def _known_gaps(
    affected_states: MaterializedTable, notices: ChangeLog, batch_id: int
) -> DataFrame:
    """Return each device's gaps: before its first reading, after its last, and silences that late data may affect."""

    def build_gap(from_us: Column, until_us: Column, has_notice: Column) -> Column:
        return struct(
            from_us.alias("from_us"),
            until_us.alias("until_us"),
            has_notice.alias("has_notice"),
        )

    leading_gap = build_gap(lit(None).cast("long"), col("first_us"), lit(False))
    trailing_gap = build_gap(col("last_us"), lit(_NEVER_US), col("has_notice"))
    gaps = affected_states.rows.select(
        "device_id", inline(array(leading_gap, trailing_gap))
    )
    if (late_us := affected_states.metrics["late_us"]) is None:
        return gaps
    closed_notices = notices.read(before=batch_id).filter(
        col("back_at") > timestamp_micros(lit(late_us))
    )
    notice_gap = build_gap(
        unix_micros("last_heard_at"), unix_micros("back_at"), lit(True)
    )
    affected_notices = closed_notices.join(
        affected_states.lookup, "device_id", "left_semi"
    )
    return gaps.union(affected_notices.select("device_id", inline(array(notice_gap))))


def _build_activity_timeline(activity: DataFrame, gaps: DataFrame) -> DataFrame:
    """Merge new activity with known gap boundaries in time order, adding the next arrival and an `in_gap` flag."""
    gap_starts = gaps.withColumn("first_us", col("from_us")).withColumnRenamed(
        "from_us", "last_us"
    )
    gap_ends = gaps.filter(col("until_us") < _NEVER_US).selectExpr(
        "device_id", "until_us AS first_us", "until_us AS last_us"
    )
    device_window = Window.partitionBy("device_id").orderBy("first_us")
    last_us = F.max("last_us").over(device_window)
    return gap_starts.unionByName(
        activity.unionByName(gap_ends), allowMissingColumns=True
    ).withColumns(
        {
            "last_us": last_us,
            "back_us": lead("first_us").over(device_window),
            "in_gap": last_us
            < coalesce(F.max("until_us").over(device_window), lit(_NEVER_US)),
        }
    )


def _build_silence_notices(timeline: DataFrame, is_overdue: Column) -> DataFrame:
    """Build notices for gaps over the threshold, marking earlier notices that no longer apply as `withdrawn`."""
    exceeds_threshold = coalesce(
        col("back_us") - col("last_us") > SILENCE_THRESHOLD_US, is_overdue
    )
    current_notices = timeline.filter(col("in_gap") & exceeds_threshold).selectExpr(
        "device_id", "last_us", "back_us", "false AS withdrawn"
    )
    previous_notices = timeline.filter("has_notice").selectExpr(
        "device_id", "first_us", "NULL", "true"
    )
    return (
        current_notices.union(previous_notices)
        .groupBy("device_id", "last_us")
        .agg(F.max("back_us").alias("back_us"), every("withdrawn").alias("withdrawn"))
        .select(
            "device_id",
            timestamp_micros("last_us").alias("last_heard_at"),
            timestamp_micros("back_us").alias("back_at"),
            floor_div(col("back_us") - col("last_us"), 1000).alias("silent_ms"),
            "withdrawn",
            timestamp_to_utc_date(timestamp_micros("last_us")).alias("date"),
        )
    )
