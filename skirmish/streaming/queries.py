"""Streaming checks that replay a snapshot through each job and read back the output."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skirmish import schemas
from skirmish.game import curation
from skirmish.scratch import store
from skirmish.session import setting
from skirmish.sources.database import ALERTS, COMBAT_RESULTS
from skirmish.sources.sandbox import Sandbox, scratch_lake
from skirmish.sources.table import Table
from skirmish.streaming import devices, ingest, unanswered
from skirmish.streaming.replay import SMALL_BATCH_BYTES, replay

_MESSAGE_TABLES = ["position_messages"]
_READING_TABLES = ["position_readings"]
_RESUME_BATCH_COUNT = 3
_POLL_COUNT = 3


def _run_detector_in_sandbox(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    **replay_options
) -> Sandbox:
    """Replay the snapshot messages through a detector and return the sandbox whose database holds its alerts."""
    sandbox = Sandbox(spark, data_dir)
    replay(
        spark,
        data_dir,
        _MESSAGE_TABLES,
        partial(start, database=sandbox.database, lake=sandbox.lake),
        **replay_options
    )
    return sandbox


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all topic messages and return bronze positions."""
    lake = scratch_lake(spark)
    replay(
        spark, data_dir, _MESSAGE_TABLES, partial(ingest.start_raw_ingest, lake=lake)
    )
    return lake.bronze_positions.read_or_empty()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all topic messages, restarting from the checkpoint between batches, and return bronze positions."""
    lake = scratch_lake(spark)
    replay(
        spark,
        data_dir,
        _MESSAGE_TABLES,
        partial(ingest.start_raw_ingest, lake=lake),
        _RESUME_BATCH_COUNT,
    )
    return lake.bronze_positions.read_or_empty()


def land_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the operational alerts as a stream and return bronze alerts."""
    lake = scratch_lake(spark)

    def start_query(alerts: DataFrame) -> StreamingQuery:
        dated_alerts = curation.with_archive_date(alerts)
        return ingest.ingest_stream(
            dated_alerts, lake.bronze_alerts, lake.checkpoint("alert-archive")
        )

    replay(spark, data_dir, ["alerts"], start_query)
    return lake.bronze_alerts.read_or_empty()


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from its earliest offset and return the parsed readings."""
    lake = scratch_lake(spark)
    sink_table = Table(lake.root / "received", schemas.READINGS)

    def start_query(messages: DataFrame) -> StreamingQuery:
        return ingest.ingest_stream(
            curation.to_readings(messages), sink_table, lake.checkpoint("subscriber")
        )

    replay(spark, data_dir, _MESSAGE_TABLES, start_query)
    return sink_table.read_or_empty()


def stream_curate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate messages directly from the topic and return silver positions."""
    lake = scratch_lake(spark)
    replay(spark, data_dir, _MESSAGE_TABLES, partial(ingest.start_curation, lake=lake))
    return lake.silver_positions.read_or_empty()


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest faction, status and position."""
    lake = scratch_lake(spark)
    replay(
        spark, data_dir, _READING_TABLES, partial(devices.start_device_state, lake=lake)
    )
    return lake.device_state.read().drop("bucket")


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which a device was silent for over a minute, and when it resumed reporting."""
    lake = scratch_lake(spark)
    replay(
        spark,
        data_dir,
        _READING_TABLES,
        partial(devices.start_silence_watch, lake=lake),
    )
    return lake.silence_notices.read().drop("date")


def stream_unanswered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts with no matching combat result within five minutes."""
    sandbox = Sandbox(spark, data_dir)
    tables = ["alerts", "combat_results"]
    replay(
        spark,
        data_dir,
        tables,
        partial(unanswered.start_answer_watch, lake=sandbox.lake),
    )
    unanswered.flush_pending_alerts(*map(sandbox.load, tables), sandbox.lake)
    return sandbox.lake.unanswered_alerts.read()
