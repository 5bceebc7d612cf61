"""Check ratings against their defining equations, and predictions against baselines on held-out data."""

import datetime as dt
import itertools
import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skirmish import schemas
from skirmish.models import churn, elo, motion, queries, strength, traffic
from skirmish.sources.snapshot import load
from tests.made_up import DAY_MS, alert, make_combat_result, make_reading
from tests.support import (
    assert_same_rows,
    offset_coordinates,
    make_df,
    great_circle_distance_m,
    collect_rows,
    sample_dir,
    select,
    write_snapshot,
)


@pytest.fixture(scope="module")
def season() -> str:
    """Return the path of a snapshot large enough to distinguish model quality from noise."""
    return sample_dir("sf0.1")


def get_test_week_start(data_dir: str) -> dt.datetime:
    [(last_date,)] = select(data_dir, "SELECT max(arrival_date) FROM delayed")
    return dt.datetime.combine(last_date - dt.timedelta(days=6), dt.time(), dt.UTC)


def test_elo_schedules_days_with_disjoint_players_in_one_step(spark):
    players_df = make_df(
        spark,
        "days ARRAY<LONG>",
        [([day],) for day in range(60)] + [([3, 70],), ([70, 71],)],
    )
    assert [sorted(days) for days in elo._schedule_days(players_df)] == [
        list(range(60)),
        [70],
        [71],
    ]


def test_churn_model_trains_on_few_players(spark):
    visits = [("regular", day) for day in range(21)] + [
        ("visitor", 0),
        ("newcomer", 13),
    ]
    readings_df = make_df(
        spark,
        schemas.READINGS,
        [make_reading(player, at_ms=day * DAY_MS) for player, day in visits],
    )
    p_churn = dict(
        collect_rows(
            churn.predict_player_churn(readings_df).select("device_id", "p_churn")
        )
    )
    assert p_churn["regular"] < p_churn["newcomer"] < p_churn["visitor"]


def assert_strengths_converged(rows: list[tuple], matchups: Counter) -> None:
    """Assert that the remaining error, estimated by one exact Newton step, is below 0.01% for every strength."""
    faction_index = {row[0]: i for i, row in enumerate(rows)}
    assert len(faction_index) == len(rows) and set(faction_index) == {
        faction for matchup in matchups for faction in matchup
    }
    wins = np.zeros((len(rows), len(rows)))
    for (winner, loser), count in matchups.items():
        wins[faction_index[winner], faction_index[loser]] = count
    combat_counts = wins + wins.T
    strengths = np.array([row[3] for row in rows])
    assert [row[1:3] for row in rows] == list(
        zip(combat_counts.sum(axis=1), wins.sum(axis=1), strict=True)
    )
    p_win = strengths[:, None] / (strengths[:, None] + strengths)
    gradient = (
        wins.sum(axis=1)
        + 0.5
        - strengths / (strengths + 1)
        - (combat_counts * p_win).sum(axis=1)
    )
    pair_weights = combat_counts * p_win * p_win.T
    neg_hessian = (
        np.diag(pair_weights.sum(axis=1) + strengths / (strengths + 1) ** 2)
        - pair_weights
    )
    assert np.abs(np.linalg.solve(neg_hessian, gradient)).max() < 1e-4


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_faction_strengths_converge(spark, snapshots, snapshot):
    matchups_sql = "SELECT winner_faction, loser_faction FROM silver_combats WHERE winner_faction <> loser_faction"
    result = collect_rows(queries.faction_strength(spark, snapshots[snapshot]))
    assert_strengths_converged(
        result, Counter(select(snapshots[snapshot], matchups_sql))
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_unbeaten_and_isolated_factions_get_finite_strengths(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("skirmish.scratch.BROADCAST_LIMIT_BYTES", broadcast_limit)
    matchups = Counter(
        {("unbeaten", "middle"): 40, ("middle", ""): 3, ("island", "other island"): 1}
    )
    combats_df = make_df(
        spark,
        "winner_faction STRING, loser_faction STRING",
        [*matchups.elements(), ("self", "self")],
    )
    assert_strengths_converged(
        collect_rows(strength.faction_strength(combats_df)), matchups
    )


def test_winner_prediction_meets_historical_win_rate_baseline(spark, season):
    baseline = select(
        season,
        """WITH first_alerts AS (
               FROM archived_alerts QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
           ), record AS (
               SELECT faction_a, faction_b, avg((winner_faction = faction_a)::INT) AS share
               FROM first_alerts JOIN silver_combats USING (ts, device_a, device_b) GROUP BY ALL
           ), results AS (
               SELECT ts, device_a, device_b, arg_min(winner_faction, id) AS winner FROM combat_results GROUP BY ALL
           )
           SELECT alerts.id, coalesce(share, 0.5), winner = faction_a, winner IS NOT NULL AND seen.id IS NULL
           FROM alerts
           LEFT JOIN record USING (faction_a, faction_b)
           LEFT JOIN results USING (ts, device_a, device_b)
           LEFT JOIN silver_combats seen USING (ts, device_a, device_b)""",
    )
    predictions = collect_rows(queries.predict_combat_winner(spark, season))

    def brier_score(rows: list[tuple]) -> float:
        return fmean(
            (p_a_wins - a_won) ** 2 for _, p_a_wins, a_won, is_test in rows if is_test
        )

    assert_same_rows(
        [(row[0], *row[2:]) for row in predictions],
        [(row[0], *row[2:]) for row in baseline],
    )
    assert brier_score(predictions) <= brier_score(baseline) + 0.002


def test_player_skill_is_trained_only_on_archived_data(spark, tmp_path):
    players = [f"player {i}" for i in range(8)]
    alerts, combats = [], []
    for i, (a, b) in enumerate(list(itertools.permutations(players, 2)) * 3):
        winner, loser = ("red", "blue") if a > b else ("blue", "red")
        alerts.append(alert(i, i, device_a=a, device_b=b))
        combats.append(
            make_combat_result(
                i, i, device_a=a, device_b=b, winner_faction=winner, loser_faction=loser
            )
        )
    strongest_vs_weakest = {"device_a": players[-1], "device_b": players[0]}
    data_dir = write_snapshot(
        tmp_path,
        archived_alerts=alerts,
        archived_combats=combats,
        alerts=[
            alert(1, DAY_MS, **strongest_vs_weakest),
            alert(2, DAY_MS, faction_a="new", faction_b=""),
        ],
        combat_results=[
            make_combat_result(1, DAY_MS, **strongest_vs_weakest, winner_faction="blue")
        ],
    )
    upset_row, cold_start_row = sorted(
        collect_rows(queries.predict_combat_winner(spark, data_dir))
    )
    assert upset_row[1] > 0.9 and upset_row[2:] == (False, True)
    assert cold_start_row == (2, 0.5, None, False)


def test_churn_auc_meets_idle_time_baseline(spark, season):
    week_start_sql = f"DATE '{get_test_week_start(season).date()}'"
    expected = select(
        season,
        f"""SELECT device_id, {week_start_sql} - max(arrival_date) FILTER (arrival_date < {week_start_sql}), max(arrival_date) < {week_start_sql}
            FROM delayed WHERE device_id IS NOT NULL GROUP BY 1 HAVING min(arrival_date) < {week_start_sql}""",
    )
    predictions = collect_rows(queries.predict_player_churn(spark, season))
    _, days_idle, churned, p_churn = map(np.array, zip(*predictions, strict=True))

    def roc_auc(score: np.ndarray) -> float:
        return (np.sign(score[churned][:, None] - score[~churned]).mean() + 1) / 2

    assert_same_rows([row[:3] for row in predictions], expected)
    assert ((p_churn >= 0) & (p_churn <= 1)).all()
    assert roc_auc(p_churn) >= roc_auc(days_idle) - 0.02


def test_load_forecast_meets_hourly_mean_baseline(spark, season):
    hourly_counts = select(
        season,
        "SELECT arrival_date, hour(received_at), count(*) FROM delayed GROUP BY ALL",
    )
    load_by_hour = Counter({(date, hour): count for date, hour, count in hourly_counts})
    first_date = min(load_by_hour)[0]
    week_start = get_test_week_start(season).date()
    train_dates = [
        first_date + dt.timedelta(days=day)
        for day in range((week_start - first_date).days)
    ]
    test_hours = [
        (week_start + dt.timedelta(days=day), hour)
        for day in range(7)
        for hour in range(24)
    ]

    forecasts = sorted(collect_rows(queries.forecast_hourly_load(spark, season)))

    assert [row[:3] for row in forecasts] == [
        (*hour, load_by_hour[hour]) for hour in test_hours
    ]
    actual = [row[2] for row in forecasts]
    baseline = [
        fmean(load_by_hour[date, hour] for date in train_dates)
        for _, hour in test_hours
    ]
    assert math.dist([row[3] for row in forecasts], actual) <= 1.05 * math.dist(
        baseline, actual
    )


def test_load_forecast_is_zero_without_history(spark):
    forecasts = collect_rows(
        traffic.forecast_hourly_load(
            make_df(spark, schemas.READINGS, [make_reading(None, ts=None)])
        )
    )
    assert len(forecasts) == 168
    assert sum(row[2] for row in forecasts) == 1 and {row[3] for row in forecasts} == {
        0.0
    }


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [(churn.predict_player_churn, "churned"), (traffic.forecast_hourly_load, "actual")],
)
def test_held_out_data_does_not_leak_into_predictions(spark, season, predict, outcome):
    readings_df = load(spark, season, "position_readings")
    downsampled_df = readings_df.filter(
        (col("received_at") < get_test_week_start(season)) | (F.hash("device_id") > 0)
    )

    def collect_predictions(df) -> dict[tuple, float]:
        return {row[:-1]: row[-1] for row in collect_rows(predict(df).drop(outcome))}

    assert collect_predictions(downsampled_df) == pytest.approx(
        collect_predictions(readings_df)
    )


def test_next_position_meets_stationary_and_constant_velocity_baselines(spark, season):
    cutoff_ms = int(get_test_week_start(season).timestamp() * 1000)
    cases = select(
        season,
        f"""SELECT device_id, ts, lead(ts) OVER track - ts, [latitude, longitude],
                   [2 * latitude - from_latitude, 2 * longitude - from_longitude],
                   lead([latitude, longitude]) OVER track
            FROM steps WINDOW track AS (PARTITION BY device_id ORDER BY ts)
            QUALIFY ts >= {cutoff_ms} AND ts - from_ts BETWEEN 10000 AND 20000""",
    )
    predictions = collect_rows(queries.predict_next_position(spark, season))
    assert_same_rows([row[:2] for row in predictions], [case[:2] for case in cases])

    predicted_positions = {row[:2]: row[2:] for row in predictions}
    errors_m = [
        [
            min(great_circle_distance_m(*estimate, *actual), 100.0)
            for estimate in (
                predicted_positions[device, ts],
                stationary,
                constant_velocity,
            )
        ]
        for device, ts, gap_ms, stationary, constant_velocity, actual in cases
        if gap_ms and 10_000 <= gap_ms <= 20_000
    ]
    model_error, *baseline_errors = np.mean(errors_m, axis=0)
    assert len(errors_m) > 2_000 and model_error <= 1.05 * min(baseline_errors)


def test_next_position_extrapolates_across_antimeridian_without_lookahead(spark):
    def make_track(device: str, start_ms: int, east_offsets_m: list[int]) -> list[dict]:
        positions = [
            offset_coordinates(-16.5, 180.0, 0, east_m) for east_m in east_offsets_m
        ]
        return [
            make_reading(
                device,
                at_ms=start_ms + 15_000 * step,
                latitude=latitude,
                longitude=longitude,
            )
            for step, (latitude, longitude) in enumerate(positions)
        ]

    readings = make_track("teacher", 0, list(range(0, 400, 20))) + make_track(
        "walker", 9 * DAY_MS, [-50, -30, -10, -900]
    )
    _, antimeridian_row, _ = sorted(
        collect_rows(
            motion.predict_next_position(make_df(spark, schemas.READINGS, readings))
        )
    )
    assert -180 <= antimeridian_row[3] < -179.99
    assert (
        great_circle_distance_m(
            *antimeridian_row[2:], *offset_coordinates(-16.5, 180.0, 0, 10)
        )
        < 0.01
    )


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_play_style_inertia_does_not_exceed_speed_quartile_baseline(
    spark, snapshots, snapshot
):
    expected_profiles = select(
        snapshots[snapshot],
        """SELECT device_id, sum(distance_m) / (sum(ts - from_ts) / 1000), avg((speed_mps < 0.5)::INT)
           FROM steps WHERE ts - from_ts <= 60000 AND speed_mps <= 50 GROUP BY 1 HAVING count(*) >= 10""",
    )
    result = sorted(
        collect_rows(queries.play_style_segments(spark, snapshots[snapshot])),
        key=lambda row: (row[1], row[0]),
    )
    features = np.array([row[1:3] for row in result])
    features /= features.std(axis=0)

    def inertia(labels: np.ndarray) -> float:
        return sum(
            features[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    segments = np.array([row[3] for row in result])
    assert_same_rows([row[:3] for row in result], expected_profiles)
    assert set(segments) <= {0, 1, 2, 3}
    assert inertia(segments) <= inertia(np.arange(len(result)) * 4 // len(result))


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (queries.predict_combat_winner, "p_a_wins BETWEEN 0 AND 1"),
        (queries.predict_player_churn, "p_churn BETWEEN 0 AND 1"),
        (queries.forecast_hourly_load, "forecast BETWEEN 0 AND 1e9"),
        (
            queries.predict_next_position,
            "abs(next_latitude) <= 90 AND abs(next_longitude) <= 180",
        ),
    ],
)
def test_predictions_stay_in_valid_range_on_dirty_data(
    spark, snapshots, query, condition
):
    assert set(
        collect_rows(query(spark, snapshots["awkward"]).selectExpr(condition))
    ) == {(True,)}
