"""Tests for batch jobs that are interrupted, rerun, or run alongside the streaming jobs."""

import json
import threading
from datetime import date

import pytest

from skirmish import schemas
from skirmish.plans import compaction, quarantine, queries
from skirmish.sources.database import ALERTS, COMBAT_RESULTS, Database
from skirmish.sources.files import Location
from skirmish.sources.table import Table
from tests.made_up import alert, make_combat_result, messages, make_reading
from tests.support import assert_same_rows, crash_in, list_data_files, make_df

READINGS = [
    make_reading("a", "red", -1),
    make_reading("a", "red"),
    make_reading("b", "blue"),
]
EXPECTED_REPORTS = [
    ("alerts_by_day_type", 1, "weekday", 1),
    ("alerts_by_day_type", 2, "weekend", 1),
    ("positions_per_faction", 1, "red", 2),
    ("positions_per_faction", 2, "blue", 1),
    ("busiest_alert_hours", 1, "0", 1),
    ("busiest_alert_hours", 2, "23", 1),
    ("top_factions", 1, "red", 1),
]


def add_alerts(database: Database, *alerts: dict) -> None:
    database.restore(make_df(database.spark, schemas.ALERTS, alerts), ALERTS)


def append_bronze_positions(lake, readings: list[dict]) -> None:
    lake.bronze_positions.append(
        make_df(lake.spark, schemas.BRONZE_POSITIONS, messages(readings))
    )


@pytest.fixture
def played(spark, database, lake) -> None:
    """Seed the bronze table with three readings and the database with two alerts and one combat result."""
    append_bronze_positions(lake, READINGS)
    add_alerts(database, alert(1, -1), alert(2))
    database.restore(
        make_df(spark, schemas.COMBATS, [make_combat_result(1)]), COMBAT_RESULTS
    )


def test_compaction_merges_files_drops_only_exact_duplicates_and_skips_open_partitions(
    lake,
):
    for _ in range(3):
        append_bronze_positions(lake, [READINGS[0], READINGS[0], READINGS[1]])
    bronze = lake.bronze_positions
    open_partition_files = list_data_files(bronze.location / "ingest_date=2024-01-06")
    stats = compaction.compact(bronze, before=date(2024, 1, 6))
    assert stats == compaction.CompactionStats(
        files_before=3, rows_before=6, files_after=1, rows_after=2
    )
    assert (
        list_data_files(bronze.location / "ingest_date=2024-01-06")
        == open_partition_files
    )
    assert {file.suffix for file in list_data_files(bronze.location)} == {".avro"}

    with crash_in(Location, "write_text", after=True):
        compaction.compact(bronze)
    assert bronze.read().count() == compaction.compact(bronze).rows_after == 3


def test_rejected_messages_are_quarantined_unchanged(spark, lake):
    # Synthetic corrupted payloads, mapped to their expected rejection reasons.
    reasons = {
        None: "empty",
        "": "empty",
        "[]": "not_object",
        '{"ts":1}': "no_device",
        '{"deviceId":1}': "no_ts",
    }
    valid, *others = messages([make_reading("a")] * 6)
    invalid = [
        message | {"msg_value": payload}
        for message, payload in zip(others, reasons, strict=True)
    ]
    quarantine.audit_payloads(
        make_df(spark, schemas.BRONZE_POSITIONS, [valid, *invalid]),
        lake.rejected_messages,
    )
    assert_same_rows(
        lake.rejected_messages.read(),
        [(*row.values(), reasons[row["msg_value"]]) for row in invalid],
    )
