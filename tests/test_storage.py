"""Tests for data lake tables, scratch storage and the message topic."""

import dataclasses
import datetime as dt
import math
import re
import uuid
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, unix_date

from skirmish import schemas
from skirmish.game.curation import to_messages
from skirmish.plans.queries import publish_positions
from skirmish.scratch import scratch_folder, scratch_scope, store
from skirmish.session import run_in_parallel, setting
from skirmish.sources.changelog import ChangeLog
from skirmish.sources.files import Location
from skirmish.sources.table import AVRO, PARQUET, Table
from skirmish.sources.topic import from_kafka, open_topic
from tests.made_up import EDGE_CASE_FACTIONS, OVERLONG_FACTIONS, make_reading
from tests.support import (
    assert_same_rows,
    crash_halfway_through_a_commit,
    crash_in,
    list_data_files,
    make_df,
    get_physical_plan,
    collect_rows,
    select,
)

SCHEMA = schemas.schema(id=schemas.INT, date=schemas.DATE, faction=schemas.TEXT)
FRIDAY = dt.date(2024, 1, 5)
SATURDAY = dt.date(2024, 1, 6)
STORED_ROWS = [(1, FRIDAY, "red"), (2, SATURDAY, "red"), (3, SATURDAY, "blue")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        Location(spark, tmp_path / "lake with a space" / "table"),
        SCHEMA,
        ("date", "faction"),
    )


@pytest.mark.parametrize("file_format", [PARQUET, AVRO])
def test_arbitrary_string_partition_values_round_trip(spark, table, file_format):
    table = dataclasses.replace(table, file_format=file_format)
    factions = [
        faction for faction in (*EDGE_CASE_FACTIONS, *OVERLONG_FACTIONS) if faction
    ]
    factions += [
        None,
        "_other_",
        "_hidden",
        "..",
        "a\0b",
        "*",
        "{a,b}",
        "a._COPYING_",
        "1e3",
        "line\nbreak",
        " ",
    ]
    rows = [(row_id, FRIDAY, faction) for row_id, faction in enumerate(factions)]
    assert table.replace(make_df(spark, SCHEMA, rows)) == len(rows)
    assert_same_rows(table.read(), rows)

    table.append_once(make_df(spark, SCHEMA, rows), table.location.parent / "staging")
    assert_same_rows(table.read(), rows * 2)
    table.rewrite(table.read().distinct(), [str(FRIDAY)])
    assert_same_rows(table.read(), rows)


def test_reading_missing_table_raises_unless_optional(spark, table):
    with pytest.raises(AnalysisException):
        table.read()
    assert table.read_or_empty().schema == SCHEMA and table.read_or_empty().isEmpty()

    assert table.replace(make_df(spark, SCHEMA, [])) == 0
    assert table.exists() and table.read().isEmpty()


def test_replace_overwrites_all_partitions_even_in_dynamic_overwrite_mode(spark, table):
    table.append(make_df(spark, SCHEMA, STORED_ROWS))
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        table.replace(make_df(spark, SCHEMA, STORED_ROWS[:1]))
    assert_same_rows(table.read(), STORED_ROWS[:1])


def test_upsert_moves_row_between_partitions_without_rewriting_other_dates(
    spark, table
):
    table.append(make_df(spark, SCHEMA, STORED_ROWS))
    files_before = list_data_files(table.location / f"date={FRIDAY}")
    table.upsert(
        make_df(spark, SCHEMA, [(2, SATURDAY, "green"), (4, SATURDAY, None)]), ["id"]
    )
    assert_same_rows(
        table.read(),
        [STORED_ROWS[0], (2, SATURDAY, "green"), STORED_ROWS[2], (4, SATURDAY, None)],
    )
    assert list_data_files(table.location / f"date={FRIDAY}") == files_before


@pytest.mark.parametrize(
    ("moment", "is_visible"),
    [({}, False), ({"after": True}, True), ({"skip": 1}, True)],
    ids=["before the commit", "before publishing", "after publishing"],
)
def test_interrupted_upsert_is_atomic(spark, table, moment, is_visible):
    table.append(make_df(spark, SCHEMA, STORED_ROWS))
    with crash_in(Location, "write_text", **moment):
        table.upsert(make_df(spark, SCHEMA, [(2, SATURDAY, "green")]), ["id"])
    expected = [
        STORED_ROWS[0],
        (2, SATURDAY, "green" if is_visible else "red"),
        STORED_ROWS[2],
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read([str(SATURDAY)]), expected[1:])

    table.append(make_df(spark, SCHEMA, [(4, SATURDAY, "red")]))
    assert_same_rows(table.read(), [*expected, (4, SATURDAY, "red")])


def test_append_once_recovers_from_partial_commit_and_is_idempotent(spark, table):
    df = make_df(spark, SCHEMA, STORED_ROWS)
    staging_dir = table.location.parent / "staging"
    with crash_halfway_through_a_commit(table):
        table.append_once(df, staging_dir)
    assert 0 < table.read().count() < len(STORED_ROWS)
    with mock.patch.object(
        Location,
        "move_to",
        side_effect=AssertionError("the application renames no data file"),
    ):
        for _ in range(2):
            table.append_once(df, staging_dir)
            assert_same_rows(table.read(), STORED_ROWS)


@pytest.mark.parametrize("partition_by", [("date",), ("date", "faction")])
def test_rewrite_can_empty_a_partition(spark, table, partition_by):
    table = dataclasses.replace(table, partition_by=partition_by)
    table.append(make_df(spark, SCHEMA, STORED_ROWS))
    table.rewrite(table.read().filter("id = 2"), [str(FRIDAY), str(SATURDAY)])
    assert_same_rows(table.read(), STORED_ROWS[1:2])


def test_rewrite_runs_no_jobs_beyond_its_two_writes(spark, table):
    def count_jobs(write_fn) -> int:
        job_group_id = uuid.uuid4().hex

        def run_in_job_group() -> None:
            spark.sparkContext.setJobGroup(job_group_id, "counted")
            write_fn()

        run_in_parallel(spark, counted=run_in_job_group)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))

    df = make_df(spark, SCHEMA, STORED_ROWS)
    append_job_count = count_jobs(lambda: table.append(df))
    assert (
        count_jobs(lambda: table.rewrite(df, [str(FRIDAY), str(SATURDAY)]))
        == append_job_count + 1
    )


def test_rewrite_rereads_only_the_partition_with_a_dropped_subpartition(spark, table):
    table.append(make_df(spark, SCHEMA, STORED_ROWS))
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        table.rewrite(table.read().filter("id < 3"), [str(FRIDAY), str(SATURDAY)])
    assert (
        write_spy.call_count == 2
        and f"EqualTo(date,{SATURDAY})"
        in get_physical_plan(write_spy.call_args.args[1])
    )


def test_rewrite_preserves_edge_case_partition_values_when_dropping_a_subpartition(
    spark, table
):
    factions = [None, "a,b}", "*", *EDGE_CASE_FACTIONS[1:], *OVERLONG_FACTIONS]
    rows = [
        (1, day, faction)
        for day in (-1, 3_000_000)
        for faction in ("gone", *factions * 2)
    ]
    df = make_df(spark, "id INT, day INT, faction STRING", rows).withColumn(
        "date", date_from_unix_date("day")
    )
    table.append(df)
    table.rewrite(
        table.read().filter(~col("faction").eqNullSafe("gone")), table.partitions()
    )
    result_df = table.read().select("id", unix_date("date"), "faction")
    assert_same_rows(result_df, [row for row in rows if row[2] != "gone"])


def test_overlong_faction_does_not_disable_partition_pruning(spark, table):
    table.append(make_df(spark, SCHEMA, [*STORED_ROWS, (4, FRIDAY, "x" * 99)]))
    assert re.search(
        r"PartitionFilters: .*= red",
        get_physical_plan(table.read().filter("faction = 'red'")),
    )


def test_changelog_returns_latest_rows_and_reuses_slots(spark, table, monkeypatch):
    monkeypatch.setattr("skirmish.sources.changelog.SLOTS", 2)
    changelog = ChangeLog(table, ("id",))
    latest_by_id = {}
    batches = [
        [(n, FRIDAY, "red") for n in range(5000)],
        [(1, FRIDAY, "a")],
        [],
        [(1, FRIDAY, "b")],
        [(2, FRIDAY, "c")],
    ]
    for batch_id in (0, 1, 2, 3, 3, 4):
        changelog.record(batch_id, make_df(spark, SCHEMA, batches[batch_id]))
        latest_by_id |= {row[0]: row for row in batches[batch_id]}
        assert_same_rows(changelog.read(), latest_by_id.values())
    assert changelog.read(before=4).filter("id = 2").first().faction == "red"
    assert table.location.parent.count("_changes/table/[0-9]*") == 2


def test_append_does_not_commit_orphaned_task_files(spark, table):
    orphaned_output = dataclasses.replace(
        table, location=table.location / "_temporary/0/task_0_0001_m_000000"
    )
    orphaned_output.append(make_df(spark, SCHEMA, STORED_ROWS))
    table.append(make_df(spark, SCHEMA, STORED_ROWS))
    assert_same_rows(table.read(), STORED_ROWS)


def test_streaming_append_does_not_apply_pending_rewrite_of_other_dates(spark, table):
    table.append(make_df(spark, SCHEMA, STORED_ROWS[:1] * 2))
    with crash_in(Location, "write_text", after=True):
        table.rewrite(table.read().distinct(), [str(FRIDAY)])
    files_before = list_data_files(table.location / f"date={FRIDAY}")
    table.append_once(
        make_df(spark, SCHEMA, STORED_ROWS[1:]), table.location.parent / "first"
    )
    assert list_data_files(table.location / f"date={FRIDAY}") == files_before

    table.append_once(
        make_df(spark, SCHEMA, [(4, FRIDAY, "red")]), table.location.parent / "second"
    )
    assert_same_rows(table.read(), [*STORED_ROWS, (4, FRIDAY, "red")])


def test_append_rejects_streaming_file_sink_directory(spark, table):
    (table.location / "_spark_metadata").make_folder()
    with pytest.raises(ValueError, match="streaming file sink"):
        table.append(make_df(spark, SCHEMA, STORED_ROWS))


def test_store_excludes_failed_task_attempts_from_output_and_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    stored = store(
        spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id LONG"),
        total=F.sum("id"),
    )
    assert (stored.count, stored.metrics, stored.rows.count()) == (
        100,
        {"total": 4950},
        100,
    )


def test_broadcast_requires_small_measured_size(spark):
    assert store(spark.range(1_000)).is_small
    assert not store(
        spark.range(1_000).selectExpr("repeat('x', 100000) AS compresses_well")
    ).is_small
    assert not store(spark.range(1).selectExpr("array(id) AS unmeasured")).is_small


def test_scratch_scope_cleans_up_own_directories_across_threads(spark):
    outer_dir = scratch_folder(spark, "outer")
    with scratch_scope():
        inner_dir = run_in_parallel(
            spark, folder=lambda: scratch_folder(spark, "inner")
        )["folder"]
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_setting_restores_original_config_on_exit(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    with setting(spark, config_key, "3"):
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key) == original_value


def test_write_text_overwrites_without_leaving_temp_file(spark, tmp_path):
    file = Location(spark, tmp_path / "feed.json")
    for text in ("a much longer first text", "é"):
        file.write_text(text)
    assert Path(str(file)).read_text("utf-8") == file.read_text() == "é"
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["feed.json"]


def test_write_text_overwrites_when_plain_rename_fails(spark, tmp_path):
    file = Location(spark, tmp_path / "feed.json")
    file.write_text("old")
    with mock.patch.object(file._fs, "rename", lambda source, target: False):
        file.write_text("new")
    assert file.read_text() == "new"


def test_publish_assigns_stable_partitions_and_consecutive_offsets(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    readings = [make_reading(f"band-{i % 40}", at_ms=i) for i in range(400)]
    for batch in (readings[:250], readings[250:]):
        topic.publish(to_messages(make_df(spark, schemas.READINGS, batch)))

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for key, _, _, partition, offset, _ in collect_rows(
        topic.read().orderBy("kafka_ts")
    ):
        offsets_by_partition[partition].append(offset)
        partitions_by_key[key].add(partition)
    assert (
        sorted(offsets_by_partition) == list(range(6))
        and sum(map(len, offsets_by_partition.values())) == 400
    )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_published_readings_round_trip(spark, snapshots, snapshot):
    readings = select(
        snapshots[snapshot],
        "SELECT device_id AS key, * EXCLUDE (received_at) FROM position_readings",
    )
    expected = [
        tuple(
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in row
        )
        for row in readings
    ]
    assert_same_rows(
        publish_positions(spark, snapshots[snapshot]).drop("msg_value"), expected
    )


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark,
        "kafka://one.invalid:9092,two.invalid:9092/tracks?kafka.security.protocol=SSL",
        500,
    )
    broker_options = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    source_options = {
        "subscribe": "tracks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    source_options["minPartitions"] = str(spark.sparkContext.defaultParallelism)
    assert topic.read_options() == broker_options | source_options
    assert topic.write_options() == broker_options | {
        "topic": "tracks",
        "kafka.acks": "all",
    }

    columns_ddl = "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP"
    assert (
        from_kafka(make_df(spark, f"{columns_ddl}, timestampType INT", [])).schema
        == schemas.MESSAGES
    )
