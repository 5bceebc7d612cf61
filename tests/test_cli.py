"""End-to-end tests that run the CLI commands in pipeline order."""

import json
from collections.abc import Iterator

import pytest

from skirmish import schemas
from skirmish.cli import build_parser, main
from skirmish.game.curation import to_raw_envelope
from skirmish.game.queries import row_counts
from skirmish.session import JOB_SETTINGS, STATE_STORE_SETTING, setting
from skirmish.sources.table import AVRO
from skirmish.sources.topic import open_topic
from tests.made_up import DAY_MS, alert, make_combat_result, make_reading
from tests.support import assert_same_rows, collect_rows, write_snapshot


@pytest.fixture
def deployment(monkeypatch, spark, tmp_path, database, lake) -> Iterator[None]:
    monkeypatch.setenv("SKIRMISH_LAKE", str(lake.root))
    monkeypatch.setenv("SKIRMISH_DATABASE", database.url)
    monkeypatch.setenv("SKIRMISH_TOPIC", str(tmp_path / "topic"))
    with setting(spark, STATE_STORE_SETTING, JOB_SETTINGS[STATE_STORE_SETTING]):
        yield


def run(*commands: str) -> None:
    for command in commands:
        main(command.split())


def publish(tmp_path, *readings: dict) -> None:
    run(
        f"publish --table {write_snapshot(tmp_path, position_readings=readings)}/position_readings.parquet"
    )


def test_pipeline_builds_dashboard_and_refreshes_incrementally(
    deployment, tmp_path, lake, capsys
):
    publish(
        tmp_path,
        make_reading("a", "red"),
        make_reading("b", "blue"),
        make_reading("c", "blue", latitude=48.8572),
        make_reading(None),
    )
    run("create-tables", "ingest", "detect", "resolve", "weekly")
    assert json.loads(lake.feed.read_text()) == {
        "positions_per_faction": [
            {"faction": "blue", "total_positions": 2},
            {"faction": "red", "total_positions": 1},
        ],
        "activity_per_hour": [{"hour": 0, "active_devices": 3}],
        "volume_by_day_type": [{"is_weekend": True, "nb_positions": 3}],
        "faction_ranking": [{"winner_faction": "red", "nb_wins": 1}],
    }
    assert "Which faction wins most?" in capsys.readouterr().out

    publish(
        tmp_path,
        make_reading("a", "red", 2 * DAY_MS),
        make_reading("c", "blue", 2 * DAY_MS + 1, latitude=48.8572),
    )
    run(
        "ingest",
        "detect --radius 100",
        "resolve",
        "refresh --days 2024-01-08",
        "merge-combats",
    )
    refreshed_feed = lake.feed.read_text()
    assert_same_rows(lake.faction_ranking.read(), [("red", 1), ("blue", 1)])
    assert_same_rows(lake.volume_by_day_type.read(), [(True, 3), (False, 2)])

    run("compact", "audit", "archive", "silver", "gold", "reports")
    assert lake.feed.read_text() == refreshed_feed
    assert collect_rows(lake.rejected_messages.read().select("reason")) == [
        ("no_device",)
    ]

    run(f"export --output {tmp_path}/monday --since 2024-01-08")
    counts = {
        table: count
        for table, count in collect_rows(row_counts(lake.spark, f"{tmp_path}/monday"))
        if count
    }
    assert counts == {
        "position_readings": 2,
        "bronze_positions": 2,
        "archived_alerts": 1,
        "archived_combats": 1,
    }


def test_streaming_jobs_populate_tables_from_topic_and_exports(
    deployment, tmp_path, lake, database
):
    publish(
        tmp_path,
        make_reading("a", "red"),
        make_reading("b", "blue"),
        make_reading("a", "red", 90_000),
    )
    write_snapshot(
        tmp_path,
        alerts=[alert(1), alert(2, DAY_MS)],
        combat_results=[make_combat_result(1, DAY_MS)],
    )
    run(
        "curate",
        "detect --per-trigger",
        *(
            f"watch {table}"
            for table in (
                "event-time-alerts",
                "faction-activity",
                "device-state",
                "silent-devices",
            )
        ),
        f"watch-ranking --results {tmp_path}/combat_results.*",
        f"watch-answers --alerts {tmp_path}/alerts.* --results {tmp_path}/combat_results.*",
    )
    expected_counts = [
        (lake.silver_positions, 3),
        (lake.event_time_alerts, 1),
        (lake.faction_activity, 4),
        (lake.device_state, 2),
        (lake.silence_notices, 2),
        (lake.live_ranking, 1),
        (lake.unanswered_alerts, 1),
    ]
    assert [table.read().count() for table, _ in expected_counts] == [
        count for _, count in expected_counts
    ]
    assert database.read("alerts").count() == 1


def test_streaming_jobs_read_database_changes_without_export(
    deployment, tmp_path, lake
):
    publish(tmp_path, make_reading("a", "red"), make_reading("b", "blue", 60_000))
    run(
        "detect --per-trigger --max-apart inf",
        "resolve",
        "follow",
        "watch-ranking",
        "watch-answers",
    )
    assert collect_rows(
        lake.live_ranking.read().select("winner_faction", "nb_wins")
    ) == [("red", 1)]

    publish(
        tmp_path,
        make_reading("c", "red", 9 * DAY_MS),
        make_reading("d", "blue", 9 * DAY_MS),
    )
    run("detect", "live-ranking", "watch-answers", "rank")
    assert collect_rows(
        lake.live_ranking.read().select("winner_faction", "nb_wins")
    ) == [("red", 2)]
    assert (
        collect_rows(lake.faction_ranking.read()) == [("red", 2)]
        and lake.unanswered_alerts.read().isEmpty()
    )

    # The combat results were just inserted, so only a player with no combats counts as dormant.
    publish(tmp_path, make_reading("idle"))
    run("ingest", "erase-dormant --hours 200")
    assert_same_rows(
        lake.bronze_positions.read().select("msg_key"), [(device,) for device in "abcd"]
    )


def test_adopt_imports_bronze_data_written_by_file_sink(
    deployment, spark, tmp_path, lake
):
    publish(tmp_path, make_reading("a"), make_reading("b", at_ms=-1))
    raw_df = to_raw_envelope(open_topic(spark, str(tmp_path / "topic")).stream()).toDF(
        *schemas.TOPIC_DUMP.names
    )
    writer = (
        raw_df.writeStream.format(AVRO)
        .partitionBy("ingest_date")
        .trigger(availableNow=True)
    )
    writer.start(
        f"{tmp_path}/old/positions", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    run(f"adopt --source {tmp_path}/old", f"adopt --source {tmp_path}/old", "silver")
    assert_same_rows(lake.silver_positions.read().select("device_id"), [("a",), ("b",)])


def test_query_command_prints_or_saves_result(spark, tmp_path, capsys):
    snapshot = write_snapshot(tmp_path, archived_combats=[make_combat_result(1)])
    run(f"query faction_ranking --snapshot {snapshot}")
    assert "nb_wins" in capsys.readouterr().out
    run(f"query faction_ranking --snapshot {snapshot} --output {tmp_path}/result")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result")) == [("red", 1)]


def test_lake_option_overrides_env_var_and_is_required_without_it(monkeypatch):
    monkeypatch.setenv("SKIRMISH_LAKE", "usual")
    assert build_parser().parse_args(["silver"]).lake == "usual"
    assert build_parser().parse_args(["silver", "--lake", "other"]).lake == "other"
    monkeypatch.delenv("SKIRMISH_LAKE")
    with pytest.raises(SystemExit):
        build_parser().parse_args(["silver"])
