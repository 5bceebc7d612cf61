"""Tests for analytics queries with approximate results or data-dependent execution paths."""

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skirmish import schemas
from skirmish.analytics import encounters, engagement, estimates, intake, queries
from skirmish.catalog import get_reference_sql
from skirmish.functions.geo import EARTH_RADIUS_M
from skirmish.operators.polyline import douglas_peucker
from skirmish.sources.snapshot import load
from tests.made_up import TOWNS
from tests.support import (
    assert_same_rows,
    offset_coordinates,
    make_df,
    great_circle_distance_m,
    collect_rows,
    run_sql,
    select,
    to_unit_vector,
)

PARAMETRIZE_SNAPSHOTS = pytest.mark.parametrize("snapshot", ["sample", "awkward"])


def distance_to_arc_m(position: tuple, start: tuple, end: tuple) -> float:
    """Find the point-to-arc distance by ternary search, as it has at most one interior minimum along the arc."""
    point, a, b = (
        to_unit_vector(*coordinates) for coordinates in (position, start, end)
    )

    def chord_length(fraction: float) -> float:
        interpolated = [x + fraction * (y - x) for x, y in zip(a, b, strict=True)]
        return math.dist(
            point,
            [value / (math.hypot(*interpolated) or 1.0) for value in interpolated],
        )

    low = 0.0
    high = 1.0
    length_m = great_circle_distance_m(*start, *end)
    while (high - low) * length_m > 0.001:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right) if chord_length(left) < chord_length(right) else (left, high)
        )
    return EARTH_RADIUS_M * min(chord_length(0.0), chord_length(low), chord_length(1.0))


def count_douglas_peucker_points(track: list[tuple]) -> int:
    errors = [distance_to_arc_m(point, track[0], track[-1]) for point in track[1:-1]]
    if max(errors, default=0.0) <= 25.0:
        return min(len(track), 2)
    split_idx = 1 + errors.index(max(errors))
    return (
        count_douglas_peucker_points(track[: split_idx + 1])
        + count_douglas_peucker_points(track[split_idx:])
        - 1
    )


def assert_simplified_within_tolerance(
    track: list[tuple], keep_mask: list[bool]
) -> None:
    assert keep_mask[0] and keep_mask[-1]
    for start, end in itertools.pairwise(np.flatnonzero(keep_mask)):
        assert all(
            distance_to_arc_m(point, track[start], track[end]) <= 25.01
            for point in track[start + 1 : end]
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(TOWNS),
    st.lists(st.lists(st.tuples(*[st.integers(-90, 90)] * 2), min_size=1), min_size=1),
)
def test_douglas_peucker_stays_within_tolerance(town, offsets):
    tracks = [
        [offset_coordinates(*town, *offset) for offset in track] for track in offsets
    ]
    points = np.array([to_unit_vector(*point) for track in tracks for point in track])
    keep_flags = iter(
        douglas_peucker(points, np.array(list(map(len, tracks))), 25.0 / EARTH_RADIUS_M)
    )
    for track in tracks:
        assert_simplified_within_tolerance(track, [next(keep_flags) for _ in track])


@PARAMETRIZE_SNAPSHOTS
def test_simplify_tracks_returns_small_subset_of_gps_fixes(spark, snapshots, snapshot):
    fixes = select(snapshots[snapshot], "SELECT * FROM fixes ORDER BY device_id, ts")
    result = collect_rows(queries.simplify_tracks(spark, snapshots[snapshot]))
    retained_fixes, reference_count = set(result), 0
    assert len(retained_fixes) == len(result) and retained_fixes <= set(fixes)
    for _, group in itertools.groupby(fixes, lambda fix: (fix[0], fix[1] // 3_600_000)):
        track = list(group)
        assert_simplified_within_tolerance(
            [fix[2:] for fix in track], [fix in retained_fixes for fix in track]
        )
        reference_count += count_douglas_peucker_points([fix[2:] for fix in track])
    assert len(retained_fixes) <= 1.02 * reference_count


def test_nearest_opponent_dense_area_search_matches_reference_sql(spark, snapshots):
    result_df = encounters.nearest_opponent(
        load(spark, snapshots["sample"], "position_readings"), crowd_rows=5
    )
    assert_same_rows(
        result_df,
        run_sql(snapshots["sample"], get_reference_sql(queries.nearest_opponent))[1],
    )


def test_payload_field_drift_handles_duplicate_json_keys(spark):
    # Synthetic payload with a duplicate key.
    bronze_df = make_df(
        spark,
        schemas.BRONZE_POSITIONS,
        [{"msg_value": '{"ts":1,"ts":2,"Status":null}'}],
    )
    fields_df = intake.payload_field_drift(bronze_df).select(
        "field_name", "json_type", "expected"
    )
    assert_same_rows(fields_df, [("ts", "number", True), ("Status", "null", False)])


@PARAMETRIZE_SNAPSHOTS
def test_approx_device_counts_are_within_five_percent(spark, snapshots, snapshot):
    exact = select(
        snapshots[snapshot],
        """SELECT date, hour(event_time) AS hour, count(DISTINCT device_id) FROM silver_positions
           GROUP BY GROUPING SETS ((date), (hour), ())""",
    )
    actual = collect_rows(queries.approx_activity_per_hour(spark, snapshots[snapshot]))
    assert {row[1:3]: row[3] for row in actual} == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05
    )
    assert all(
        grain == ("date" if date else "all" if hour is None else "hour")
        for grain, date, hour, _ in actual
    )


def test_sketches_have_bounded_size_and_deduplicate_devices_across_days(spark):
    readings = spark.range(600_000).selectExpr(
        "string(id % 200000) AS device_id", "id div 200000 * 86400000 AS ts"
    )
    sketches = estimates.device_sketches(readings)
    assert all(len(sketch) < 17_000 for *_, sketch in collect_rows(sketches))
    assert [
        row[-1] for row in collect_rows(estimates.active_devices(sketches))
    ] == pytest.approx([200_000] * 5, rel=0.03)


def assert_percentiles_within_rank_error(
    estimate: tuple, sorted_delays: list[int]
) -> None:
    _, count, *percentiles = estimate
    assert count == len(sorted_delays)
    for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
        low = max(math.floor((quantile - 0.002) * count), 1)
        high = min(math.ceil((quantile + 0.002) * count), count)
        assert sorted_delays[low - 1] <= value <= sorted_delays[high - 1]


@PARAMETRIZE_SNAPSHOTS
def test_approx_delay_percentiles_are_within_rank_error(spark, snapshots, snapshot):
    hourly_sql = """SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))), list(delay_ms ORDER BY delay_ms)
                 FROM delayed WHERE ts IS NOT NULL GROUP BY 1"""
    delays_by_hour = dict(select(snapshots[snapshot], hourly_sql))
    actual = collect_rows(queries.approx_arrival_delay(spark, snapshots[snapshot]))
    assert sorted(row[0] for row in actual) == sorted(delays_by_hour)
    for estimate in actual:
        assert_percentiles_within_rank_error(estimate, delays_by_hour[estimate[0]])


def test_approx_delay_percentiles_for_high_volume_hour(spark):
    readings = spark.range(400_000).selectExpr(
        "-id AS ts", "timestamp_millis(0) AS received_at"
    )
    [estimate] = collect_rows(estimates.estimate_arrival_delay(readings))
    assert_percentiles_within_rank_error(estimate, list(range(400_000)))


def test_sessions_ignore_duplicates_and_null_device_or_timestamp(spark):
    timestamps = {
        "a": [-300_000, -300_000, 0, 0, 22_500, 322_501, None],
        "": [7, 7],
        None: [1, 2],
    }
    rows = [
        {"device_id": device, "ts": ts}
        for device in timestamps
        for ts in timestamps[device]
    ]
    assert_same_rows(
        engagement.play_sessions(make_df(spark, schemas.READINGS, rows)),
        [
            ("a", 1, -300_000, 22_500, 3, 300_000, 20),
            ("a", 2, 322_501, 322_501, 1, 0, 0),
            ("", 1, 7, 7, 1, 0, 0),
        ],
    )
