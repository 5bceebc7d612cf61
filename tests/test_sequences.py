"""Tests that block-partitioned operators match a sequential scan of each key's history."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skirmish.operators import sequences
from skirmish.operators.stays import detect_stays
from skirmish.operators.throttle import throttle
from tests.support import (
    assert_same_rows,
    offset_coordinates,
    make_df,
    great_circle_distance_m,
)

EVENTS_SCHEMA = "key STRING, ts LONG, value INT"
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS


@pytest.fixture(scope="module")
def histories() -> dict[str, list[tuple[int, int]]]:
    """Return (timestamp, value) events per key, starting before the Unix epoch and crossing many block boundaries."""
    rng = random.Random(3)
    gaps_by_key = {
        "busy": [1, 7_000, 20_000, 45_000, 59_999],
        "mixed": [1, 15_000, 59_999, 60_000, 60_001, 10 * MINUTE_MS, 3 * HOUR_MS],
        "on the hour": [HOUR_MS],
        "constant": [30_000],
    }
    histories = {"single": [(0, 1)]}
    for key, gaps_ms in gaps_by_key.items():
        timestamps = itertools.accumulate(
            rng.choices(gaps_ms, k=1_500), initial=-2 * HOUR_MS
        )
        histories[key] = [
            (ts, 1 if key == "constant" else int(rng.random() < 0.8))
            for ts in timestamps
        ]
    return histories


@pytest.fixture(scope="module")
def events(spark, histories):
    return make_df(
        spark,
        EVENTS_SCHEMA,
        [(key, *event) for key, history in histories.items() for event in history],
    )


def split(history: list[tuple[int, int]], is_boundary) -> list[list[tuple[int, int]]]:
    segments = [[history[0]]]
    for prev_event, event in itertools.pairwise(history):
        if is_boundary(prev_event, event):
            segments.append([])
        segments[-1].append(event)
    return segments


def test_with_previous_has_unbounded_lookback(events, histories):
    expected = [
        (key, *event, *prev_event)
        for key, history in histories.items()
        for prev_event, event in itertools.pairwise([(None, None), *history])
    ]
    assert_same_rows(sequences.with_previous(events, ["key"], ["value"]), expected)


def test_with_recent_limits_lookback_by_max_gap(events, histories):
    def get_lagged_event(history, index, offset):
        is_recent = (
            index >= offset
            and history[index][0] - history[index - offset][0] <= offset * MINUTE_MS
        )
        return history[index - offset] if is_recent else (None, None)

    expected = [
        (
            key,
            *event,
            *get_lagged_event(history, index, 1),
            *get_lagged_event(history, index, 2),
        )
        for key, history in histories.items()
        for index, event in enumerate(history)
    ]
    assert_same_rows(
        sequences.with_recent(events, ["key"], ["value"], MINUTE_MS, depth=2), expected
    )


@pytest.mark.parametrize("max_gap_ms", [MINUTE_MS, HOUR_MS])
def test_with_recent_distinct_matches_deduplicating_first(spark, events, max_gap_ms):
    edge_cases_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(None, -1, 0), (None, 0, 0), (None, 0, 1), ("busy", None, 0)],
    )
    df = events.union(events).union(edge_cases_df)
    expected = sequences.with_recent(
        df.select("key", "ts").distinct(), ["key"], [], max_gap_ms
    )
    assert_same_rows(
        sequences.with_recent(df, ["key"], [], max_gap_ms, distinct=True), expected
    )


@pytest.mark.parametrize(("columns", "depth"), [(["value"], 1), ([], 2)])
def test_with_recent_distinct_rejects_extra_columns_and_depth_above_one(
    events, columns, depth
):
    with pytest.raises(ValueError, match="distinct times"):
        sequences.with_recent(events, ["key"], columns, MINUTE_MS, depth, distinct=True)


def test_with_latest_includes_both_window_bounds(spark, events, histories):
    lookups = [
        (key, ts + offset)
        for key, history in histories.items()
        for ts, _ in history[:200]
        for offset in (-1, 0, MINUTE_MS, MINUTE_MS + 1)
    ]
    expected = [
        (
            key,
            as_of_ts,
            max(
                (
                    ts
                    for ts, _ in histories[key][:300]
                    if 0 <= as_of_ts - ts <= MINUTE_MS
                ),
                default=None,
            ),
        )
        for key, as_of_ts in lookups
    ]
    result_df = sequences.with_latest(
        make_df(spark, "key STRING, ts LONG", lookups), events, ["key"], MINUTE_MS
    )
    assert_same_rows(
        result_df.select("key", "ts", col("latest.ts").alias("latest")), expected
    )


def test_trailing_counts_excludes_window_start_and_counts_ties(events, histories):
    expected = [
        (
            key,
            window_end,
            2 * sum(window_end - ts < MINUTE_MS for ts, _ in history[: index + 1]),
        )
        for key, history in histories.items()
        for index, (window_end, _) in enumerate(history)
    ]
    assert_same_rows(
        sequences.trailing_counts(events.union(events), ["key"], MINUTE_MS), expected
    )


def test_sessionize_splits_only_when_max_gap_is_exceeded(events, histories):
    expected = [
        (
            key,
            session_number,
            session[0][0],
            session[-1][0],
            sum(value for _, value in session),
        )
        for key, history in histories.items()
        for session_number, session in enumerate(
            split(history, lambda a, b: b[0] - a[0] > MINUTE_MS), 1
        )
    ]
    assert_same_rows(
        sequences.sessionize(events, ["key"], MINUTE_MS, total=(F.sum, "value")),
        expected,
    )


@pytest.mark.parametrize("max_gap_ms", [None, MINUTE_MS])
def test_runs_are_merged_across_blocks(events, histories, max_gap_ms):
    expected = []
    for key, history in histories.items():
        runs = split(
            history,
            lambda a, b: a[1] != b[1] or (max_gap_ms and b[0] - a[0] > max_gap_ms),
        )
        null_run = [(None, None)]
        for prev_run, run, next_run in zip(
            [null_run, *runs], runs, [*runs[1:], null_run], strict=False
        ):
            expected.append(
                (
                    key,
                    run[0][1],
                    run[0][0],
                    run[-1][0],
                    len(run),
                    prev_run[0][1],
                    next_run[0][0],
                )
            )
    assert_same_rows(
        sequences.runs(events, ["key"], "value", max_gap_ms=max_gap_ms), expected
    )


@pytest.mark.parametrize("cooldown_ms", [1, 20_000, MINUTE_MS])
def test_throttle_applies_cooldown_across_blocks(events, histories, cooldown_ms):
    expected = []
    for key, history in histories.items():
        emitted = [[key, history[0][0], 0]]
        for ts, _ in history[1:]:
            if ts - emitted[-1][1] >= cooldown_ms:
                emitted.append([key, ts, 0])
            else:
                emitted[-1][2] += 1
        expected += map(tuple, emitted)
    assert_same_rows(throttle(events, ["key"], cooldown_ms), expected)


@pytest.mark.parametrize("block_points", [1000, 40])
def test_detect_stays_is_independent_of_block_size(spark, block_points):
    rng, points, expected = random.Random(4), [], []
    for key, step_stddev_m in (("stuck", 0), ("strolling", 9), ("running", 40)):
        ts, position, runs = 0, (0.0, 179.9999), []
        for _ in range(200):
            ts += rng.choice([15_000] * 60 + [300_000, 300_001] * bool(step_stddev_m))
            position = offset_coordinates(
                *position, rng.gauss(0, step_stddev_m), rng.gauss(0, step_stddev_m)
            )
            points.append((key, ts, *position))
            if (
                runs
                and ts - runs[-1][2] <= 300_000
                and great_circle_distance_m(*runs[-1][4:], *position) < 50
            ):
                runs[-1][2:4] = ts, runs[-1][3] + 1
            else:
                runs.append([key, ts, ts, 1, *position])
        expected += [tuple(run) for run in runs if run[2] - run[1] >= 120_000]
    tracks_df = make_df(
        spark, "key STRING, ts LONG, latitude DOUBLE, longitude DOUBLE", points
    )
    assert_same_rows(
        detect_stays(tracks_df, ["key"], 50.0, 300_000, 120_000, block_points), expected
    )
