"""Tests for streaming jobs: intermediate output after each micro-batch, and crash recovery."""

import itertools
import random
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skirmish import schemas
from skirmish.session import setting
from skirmish.sources.changelog import ChangeLog
from skirmish.sources.database import ALERTS, Database
from skirmish.sources.table import Table
from skirmish.streaming import devices, ingest, queries, unanswered
from tests.made_up import DAY_MS, alert, make_combat_result, messages, make_reading
from tests.support import (
    SATURDAY_MS,
    make_arrow_table,
    assert_same_rows,
    crash_in,
    list_data_files,
    epoch_ms_to_datetime,
    collect_rows,
    select,
)

MINUTE_MS = 60_000


class FileStreamSource:
    """A streaming source backed by a directory that receives one Parquet file per batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        self._folder = folder
        self._schema = schema
        self._numbers = itertools.count()
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def after(self, rows: Iterable[dict]) -> DataFrame:
        """Write `rows` to a new source file and return the streaming DataFrame."""
        temp_path = self._folder / "_draft"
        pq.write_table(make_arrow_table(self._schema, rows), temp_path)
        temp_path.rename(self._folder / f"{next(self._numbers)}.parquet")
        return self.stream


@pytest.fixture
def inbox(
    spark, tmp_path_factory
) -> Iterator[Callable[[StructType], FileStreamSource]]:
    """Yield a FileStreamSource factory. Use two shuffle partitions, since each needs a state store per batch."""
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield lambda schema: FileStreamSource(
            spark, tmp_path_factory.mktemp("inbox"), schema
        )


def read_alert_pairs(database: Database) -> list[str]:
    return sorted(
        a + b
        for a, b in collect_rows(database.read(ALERTS).select("device_a", "device_b"))
    )


def test_job_with_trigger_interval_stays_active(inbox, lake):
    topic = inbox(schemas.MESSAGES)
    query = ingest.start_raw_ingest(topic.stream, lake, every_s=0.2)
    for expected_count, message in enumerate(messages([make_reading("a")] * 3), 1):
        topic.after([message])
        while lake.bronze_positions.read_or_empty().count() < expected_count:
            query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert lake.checkpoint("raw-ingest").count("staging/*") == 1


def test_curation_drops_duplicates_regardless_of_lateness(inbox, lake):
    topic = inbox(schemas.MESSAGES)
    with crash_in(Table, "append", after=True):
        ingest.start_curation(
            topic.after(messages([make_reading("a")])), lake
        ).awaitTermination()
    late_arrival = {"received_at": epoch_ms_to_datetime(SATURDAY_MS + 90 * DAY_MS)}
    resent_messages = messages(
        [
            make_reading("a", "amber", **late_arrival),
            make_reading("b", "", **late_arrival),
            make_reading("a", at_ms=90 * DAY_MS),
        ]
    )
    ingest.start_curation(topic.after(resent_messages), lake).awaitTermination()
    assert_same_rows(
        lake.silver_positions.read().select("device_id", "faction"),
        [("a", "red")] * 2 + [("b", None)],
    )


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_curation_keeps_one_intact_message_per_key(spark, snapshots, snapshot):
    columns = (
        "ts, device_id, nullif(faction, '') AS faction, status, latitude, longitude"
    )
    valid_filter = "origin = 'topic' AND ts IS NOT NULL AND device_id IS NOT NULL"
    source_rows = set(
        select(
            snapshots[snapshot], f"SELECT {columns} FROM decoded WHERE {valid_filter}"
        )
    )
    curated_rows = collect_rows(
        queries.stream_curate_positions(spark, snapshots[snapshot]).drop(
            "event_time", "date"
        )
    )
    assert set(curated_rows) <= source_rows
    assert_same_rows(
        [row[:2] for row in curated_rows], {row[:2] for row in source_rows}
    )


def test_late_and_future_readings_do_not_overwrite_latest_device_state(inbox, lake):
    source = inbox(schemas.READINGS)
    with crash_in(ChangeLog, "record", after=True):
        devices.start_device_state(
            source.after([make_reading("a", None, 9, latitude=None)]), lake
        ).awaitTermination()
    late_and_future_readings = [
        make_reading("a", "old", 1, latitude=1.0, longitude=2.0),
        make_reading("a", "future", ts=SATURDAY_MS + DAY_MS),
    ]
    devices.start_device_state(
        source.after(late_and_future_readings), lake
    ).awaitTermination()
    expected = (
        "a",
        SATURDAY_MS + 1,
        SATURDAY_MS + 9,
        None,
        "ACTIVE",
        SATURDAY_MS + 1,
        1.0,
        2.0,
    )
    assert collect_rows(lake.device_state.read().drop("bucket")) == [expected]


def test_silence_notice_opens_on_timeout_and_closes_on_next_reading(inbox, lake):
    source = inbox(schemas.READINGS)

    def process_batch(*readings: dict) -> list[tuple]:
        devices.start_silence_watch(source.after(readings), lake).awaitTermination()
        return collect_rows(
            lake.silence_notices.read().select("device_id", "silent_ms")
        )

    assert process_batch(make_reading("a"), make_reading(None, at_ms=MINUTE_MS)) == []
    assert process_batch(make_reading(None, at_ms=MINUTE_MS + 1)) == [("a", None)]
    with crash_in(ChangeLog, "record", after=True):
        process_batch(make_reading("a", at_ms=DAY_MS))
    assert process_batch() == [("a", DAY_MS)]


def test_silence_detection_handles_out_of_order_readings(inbox, lake):
    rng = random.Random(3)
    source = inbox(schemas.READINGS)
    times_by_device = {
        f"d{n}": sorted(rng.sample(range(0, 20 * MINUTE_MS, 15_000), 4 * n))
        for n in range(1, 21)
    }
    readings = [
        make_reading(device, at_ms=at_ms)
        for device, times in times_by_device.items()
        for at_ms in times
    ]
    rng.shuffle(readings)
    for batch_index in range(3):
        devices.start_silence_watch(
            source.after(readings[batch_index::3]), lake
        ).awaitTermination()
    expected = [
        (
            device,
            epoch_ms_to_datetime(SATURDAY_MS + last_ms),
            next_ms and next_ms - last_ms,
        )
        for device, times in times_by_device.items()
        for last_ms, next_ms in itertools.pairwise([*times, None])
        if (next_ms or max(times_by_device["d20"])) - last_ms > MINUTE_MS
    ]
    assert_same_rows(
        lake.silence_notices.read().select("device_id", "last_heard_at", "silent_ms"),
        expected,
    )


@pytest.mark.parametrize(
    "start", [devices.start_device_state, devices.start_silence_watch]
)
def test_small_batch_has_bounded_write_amplification(inbox, lake, start):
    source = inbox(schemas.READINGS)
    initial_readings = [make_reading(f"band-{i}") for i in range(20_000)]
    start(
        source.after([*initial_readings, make_reading("clock", at_ms=5 * MINUTE_MS)]),
        lake,
    ).awaitTermination()
    files_before = list_data_files(lake.root)
    start(
        source.after(
            [make_reading(f"band-{i}", at_ms=5 * MINUTE_MS) for i in range(100)]
        ),
        lake,
    ).awaitTermination()
    assert (
        100
        <= sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(lake.root) - files_before
        )
        <= 200
    )


def test_unanswered_alert_is_flagged_after_five_minute_timeout(inbox, lake):
    alert_source = inbox(schemas.ALERTS)
    result_source = inbox(schemas.COMBATS)

    def process_batch(new_alerts: list[dict], new_results: list[dict]) -> list[tuple]:
        unanswered.start_answer_watch(
            alert_source.after(new_alerts), result_source.after(new_results), lake
        ).awaitTermination()
        return collect_rows(
            lake.unanswered_alerts.read().orderBy("alert_id").select("alert_id")
        )

    assert (
        process_batch(
            [alert(1), alert(2, 1), alert(3, 4 * MINUTE_MS)],
            [make_combat_result(1, 4 * MINUTE_MS)],
        )
        == []
    )
    result_at_deadline = make_combat_result(
        2, created_at=epoch_ms_to_datetime(SATURDAY_MS + 5 * MINUTE_MS)
    )
    assert process_batch(
        [alert(4, 6 * MINUTE_MS)],
        [result_at_deadline, make_combat_result(3, 7 * MINUTE_MS)],
    ) == [(2,)]
    assert process_batch([alert(5), alert(6, 2)], [make_combat_result(4, 1)]) == [
        (2,),
        (6,),
    ]
    assert collect_rows(lake.late_results.read().select("id")) == [(4,)]
