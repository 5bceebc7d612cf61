"""Flag alerts that get no combat result within five minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skirmish.functions.clock import floor_div
from skirmish.game.curation import ENCOUNTER_KEY
from skirmish.rules import ANSWER_TARGET_MS
from skirmish.scratch import store
from skirmish.sources.lake import Lake
from skirmish.streaming.batches import Batch, last_note, start_batches
from skirmish.streaming.history import History

ALLOWED_LATENESS_MS = 5_000
_JOB_NAME = "answer-watch"


def unanswered_alerts(alerts: DataFrame, results: DataFrame) -> DataFrame:
    """Return alerts with no result for the same encounter in the five minutes after their creation.

    Time is bucketed into five-minute slots, so only two results matter: the last in the alert's slot and the
    first in the next. Each alert therefore joins at most one row, however many results its encounter has and
    however the alerts are partitioned.
    """
    created_us = unix_micros("created_at")
    target_us = 1000 * ANSWER_TARGET_MS
    slot = floor_div(created_us, target_us)
    results_by_slot = store(
        results.withColumn("slot", explode(array(slot - 1, slot)))
        .groupBy(*ENCOUNTER_KEY, "slot")
        .agg(
            F.max(when(slot == col("slot"), created_us)).alias("last_us"),
            F.min(when(slot > col("slot"), created_us)).alias("next_us"),
        )
    )
    is_answered = (col("last_us") >= created_us) | (
        col("next_us") <= created_us + target_us
    )
    return (
        alerts.withColumn("slot", slot)
        .join(results_by_slot.lookup, [*ENCOUNTER_KEY, "slot"], "left")
        .filter(~coalesce(is_answered, lit(False)))
        .select(col("id").alias("alert_id"), *ENCOUNTER_KEY, "created_at")
    )


def start_answer_watch(
    alerts: DataFrame,
    results: DataFrame,
    lake: Lake,
    every_s: float | None = None,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> StreamingQuery:
    """Start a query that appends each unanswered alert once both streams are `lateness_ms` past its deadline.

    Alerts that arrive after that are evaluated immediately. Late results are quarantined in
    `quarantine/late_results`, since their alerts may already have been flagged.
    """
    created_ms = unix_millis("created_at")
    is_alert = col("is_alert")
    history = History(created_ms)

    def process_batch(batch: Batch) -> None:
        new_df, time_ranges = history.keep(batch, batch.rows)
        prev_state = batch.noted()
        max_time_exprs = {
            name: F.max(when(condition, created_ms))
            for name, condition in (("alerts", is_alert), ("results", ~is_alert))
        }
        event_times = new_df.agg(
            *(
                greatest(expr, lit(prev_state.get(name))).alias(name)
                for name, expr in max_time_exprs.items()
            ),
            least(F.min(created_ms), lit(prev_state.get("first"))).alias("first"),
        ).first()
        if event_times["alerts"] is None or event_times["results"] is None:
            batch.note(**event_times.asDict())
            return
        # Alerts created before `prev_cutoff` were already evaluated; this batch covers those before `cutoff`.
        cutoff = (
            min(event_times["alerts"], event_times["results"])
            - lateness_ms
            - ANSWER_TARGET_MS
        )
        prev_cutoff = prev_state.get("due", min(event_times["first"], cutoff))
        cutoff = max(cutoff, prev_cutoff)
        batch.note(**event_times.asDict(), due=cutoff)

        alert_ranges = [
            (prev_cutoff, cutoff),
            *(
                (start, min(end, prev_cutoff))
                for start, end in time_ranges
                if start < prev_cutoff
            ),
        ]
        history_df = history.earlier(
            batch,
            new_df,
            [(start, end + ANSWER_TARGET_MS) for start, end in alert_ranges],
        )
        events_df = (
            new_df
            if history_df is None
            else new_df.unionByName(
                history_df.filter(~is_alert | (created_ms >= prev_cutoff))
            )
        )
        unanswered_df = unanswered_alerts(
            events_df.filter(is_alert & (created_ms < cutoff)),
            events_df.filter(~is_alert),
        )
        batch.append(lake.unanswered_alerts, unanswered_df)
        if (
            "due" in prev_state
            and time_ranges
            and time_ranges[0][0] < prev_cutoff + ANSWER_TARGET_MS
        ):
            batch.append(
                lake.late_results,
                new_df.filter(
                    ~is_alert & (created_ms < prev_cutoff + ANSWER_TARGET_MS)
                ),
            )

    alert_events, result_events = (
        stream.select(
            "id", *ENCOUNTER_KEY, "created_at", lit(stream is alerts).alias("is_alert")
        )
        for stream in (alerts, results)
    )
    return start_batches(
        alert_events.unionByName(result_events),
        lake.checkpoint(_JOB_NAME),
        process_batch,
        every_s,
    )


def flush_pending_alerts(alerts: DataFrame, results: DataFrame, lake: Lake) -> int:
    """Flag the unanswered alerts still pending after both streams have permanently stopped.

    `alerts` and `results` hold the streams' contents as batch DataFrames. Only rows at or after the
    checkpointed cutoff are read.
    """
    if (cutoff := last_note(lake.checkpoint(_JOB_NAME)).get("due")) is not None:
        is_pending = col("created_at") >= timestamp_millis(lit(cutoff))
        alerts = alerts.filter(is_pending)
        results = results.filter(is_pending)
    flagged_df = lake.unanswered_alerts.read_or_empty()
    return lake.unanswered_alerts.append(
        unanswered_alerts(alerts, results).join(flagged_df, "alert_id", "left_anti")
    )
