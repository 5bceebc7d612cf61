"""Tests for game rules: encounters, database constraints, combat outcomes and deduplication."""

import json
import math

import pytest

from skirmish import schemas
from skirmish.game import curation, marts
from tests.made_up import alert, make_combat_result, make_reading
from tests.support import assert_same_rows, make_df, collect_rows

HOUR_MS = 3_600_000
RED = make_reading("a", "red")
BLUE = make_reading("b", "blue")

ENCOUNTER_CASES = {
    "44 m apart": ([RED, BLUE | {"latitude": 48.8570}], 1),
    "just over 50 m apart": ([RED, BLUE | {"latitude": 48.85705}], 0),
    "one faction": ([RED, BLUE | {"faction": "red"}], 0),
    "factions that differ in case": ([RED, BLUE | {"faction": "Red"}], 1),
    "an empty faction": ([RED, BLUE | {"faction": ""}], 1),
    "no faction": ([RED, BLUE | {"faction": None}], 0),
    "one device": ([RED, BLUE | {"device_id": "a"}], 0),
    "no device": ([RED, BLUE | {"device_id": None}], 0),
    "last millisecond of the interval": ([RED, make_reading("b", "blue", 14_999)], 1),
    "a millisecond apart in two intervals": ([RED, make_reading("b", "blue", -1)], 0),
    "clocks years apart": ([RED, BLUE | {"ts": 0}], 1),
    "repeats": ([RED, RED, BLUE, BLUE, BLUE], 6),
}


def test_reading_deduplication_keeps_one_intact_row_regardless_of_order(spark):
    duplicates = [
        make_reading("a", "blue", latitude=math.nan, longitude=0.0),
        make_reading("a", "amber", latitude=2.0, longitude=1.0),
        make_reading("a", "", latitude=1.0, longitude=9.0, status="kept"),
        make_reading("a", None, latitude=1.0, longitude=9.0, status="lost"),
    ]
    for rows in (duplicates, duplicates[::-1] * 2):
        curated_df = curation.curate_readings(make_df(spark, schemas.READINGS, rows))
        assert collect_rows(curated_df.select(*curation.READING_PRECEDENCE)) == [
            (1.0, 9.0, None, "kept")
        ]
        assert_same_rows(curation.curate_readings(curated_df), curated_df)


def test_deduplication_keeps_closest_alert_and_first_result_per_ordered_pair(spark):
    swapped = {"device_a": "b", "device_b": "a"}
    alerts = [alert(1, distance_m=math.nan), alert(3), alert(2), alert(4, **swapped)]
    assert_same_rows(
        curation.dedupe_alerts(make_df(spark, schemas.ALERTS, alerts)).select("id"),
        [(2,), (4,)],
    )
    combats = [
        make_combat_result(6, winner_faction="amber"),
        make_combat_result(5),
        make_combat_result(7, **swapped),
    ]
    assert_same_rows(
        curation.dedupe_combats(make_df(spark, schemas.COMBATS, combats)).select("id"),
        [(5,), (7,)],
    )


def test_rankings_sort_by_count_and_break_ties_by_ascending_key(spark):
    combats = [
        make_combat_result(i, winner_faction=faction)
        for i, faction in enumerate("cbbaad")
    ]
    ranking_df = marts.faction_ranking(make_df(spark, schemas.COMBATS, combats))
    assert collect_rows(ranking_df) == [("a", 2), ("b", 2), ("c", 1), ("d", 1)]
    assert collect_rows(marts.top_factions(ranking_df, 3)) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]

    alerts_df = make_df(
        spark,
        schemas.ALERTS,
        [alert(1, hour * HOUR_MS) for hour in (23, 23, 11, 10, 9, 2, 20)],
    )
    assert collect_rows(marts.busiest_alert_hours(alerts_df)) == [
        (23, 2),
        (2, 1),
        (9, 1),
        (10, 1),
        (11, 1),
    ]


def test_combat_history_sorts_by_date_without_filling_gaps(spark):
    combats_df = curation.curate_combats(
        make_df(
            spark,
            schemas.COMBATS,
            [make_combat_result(1, 72 * HOUR_MS), make_combat_result(2, -1)],
        )
    )
    assert [
        (date.day, count)
        for date, count in collect_rows(marts.combat_history(combats_df))
    ] == [(5, 1), (9, 1)]
