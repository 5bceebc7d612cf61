"""Streaming ingestion from the topic into the lake."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skirmish.game.curation import READING_KEY, curate_positions, to_raw_envelope
from skirmish.scratch import MaterializedTable
from skirmish.sources.files import Location
from skirmish.sources.lake import Lake
from skirmish.sources.table import Table
from skirmish.streaming.batches import Batch, start_batches

_MAX_PUSHED_SPANS = 100


def ingest_stream(
    stream: DataFrame, table: Table, checkpoint: Location, every_s: float | None = None
) -> StreamingQuery:
    """Append every row of a stream to a table exactly once.

    Spark's file sink gives the same guarantee, but its metadata log prevents compacting the table.
    """
    return start_batches(
        stream, checkpoint, lambda batch: batch.append(table, batch.rows), every_s
    )


def start_raw_ingest(
    messages: DataFrame, lake: Lake, every_s: float | None = None
) -> StreamingQuery:
    """Ingest every topic message into bronze without parsing or validation."""
    return ingest_stream(
        to_raw_envelope(messages),
        lake.bronze_positions,
        lake.checkpoint("raw-ingest"),
        every_s,
    )


def start_curation(
    messages: DataFrame, lake: Lake, every_s: float | None = None
) -> StreamingQuery:
    """Append deduplicated readings to silver, regardless of how late readings or duplicates arrive.

    Each micro-batch is anti-joined against the keys already in silver for the same dates. This
    needs no watermark or unbounded state, and makes batch retries idempotent.
    """
    silver = lake.silver_positions

    def append_new_readings(batch: Batch) -> None:
        silver.recover()
        staged = silver.stage(curate_positions(batch.rows))
        silver.append(_filter_new_readings(staged, silver))
        silver.merge_small_files(staged.metrics["partitions"])

    return start_batches(
        messages, lake.checkpoint("curation"), append_new_readings, every_s
    )


def _filter_new_readings(staged: MaterializedTable, silver: Table) -> DataFrame:
    dates = silver.partitions(staged.metrics["partitions"])
    if not dates:
        return staged.rows
    existing_keys = silver.read(dates).select(*READING_KEY)
    if len(dates) <= _MAX_PUSHED_SPANS:
        # Push down one timestamp range per date, so older files are skipped even if a device clock reports 1970.
        ranges = (
            staged.rows.filter(silver.is_in(dates))
            .groupBy("date")
            .agg(F.min("ts"), F.max("ts"))
            .collect()
        )
        existing_keys = existing_keys.filter(
            reduce(or_, (col("ts").between(start, end) for _, start, end in ranges))
        )
    if staged.is_small:
        existing_keys = existing_keys.join(
            staged.lookup, list(READING_KEY), "left_semi"
        )
    return staged.rows.join(existing_keys, list(READING_KEY), "left_anti")
