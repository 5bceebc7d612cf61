"""Queries that run each batch job against a snapshot in a sandbox and read back its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish import schemas
from skirmish.functions.clock import timestamp_to_utc_date
from skirmish.game import curation, marts
from skirmish.game.curation import ENCOUNTER_KEY
from skirmish.plans import compaction, erasure, quarantine
from skirmish.scratch import materialize, store
from skirmish.session import run_in_parallel
from skirmish.sources.database import COMBAT_RESULTS
from skirmish.sources.lake import Lake
from skirmish.sources.sandbox import Sandbox
from skirmish.sources.snapshot import load
from skirmish.sources.table import Table
from skirmish.sources.topic import FileTopic

_MART_KEY = ("mart", "date", "faction", "hour", "is_weekend")


def _build_curated_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Build a sandbox lake with its silver zone curated from the given snapshot tables."""
    sandbox = Sandbox(spark, data_dir)
    curation_steps = {
        "position_readings": (curation.curate_readings, sandbox.lake.silver_positions),
        "archived_alerts": (curation.curate_alerts, sandbox.lake.silver_alerts),
        "archived_combats": (curation.curate_combats, sandbox.lake.silver_combats),
    }

    def make_job(table: str):
        curate, target = curation_steps[table]
        return lambda: target.replace(curate(sandbox.load(table)))

    run_in_parallel(spark, **{table: make_job(table) for table in tables})
    return sandbox.lake


def _union_marts(tables: Sequence[Table]) -> DataFrame:
    """Union the mart tables, renaming each one's last column (its count) to `total`."""
    mart_dfs = {
        table.location.name: table.read().withColumnRenamed(
            table.schema.names[-1], "total"
        )
        for table in tables
    }
    combined = marts.union_with_label(
        "mart",
        {
            name: df.withColumnRenamed("winner_faction", "faction")
            for name, df in mart_dfs.items()
        },
    )
    return combined.select(*_MART_KEY, "total")


def _position_marts(lake: Lake) -> list[Table]:
    return [
        lake.positions_per_faction_day,
        lake.activity_per_hour,
        lake.volume_by_day_type,
    ]


def publish_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings to a topic and return the messages with their decoded fields."""
    sandbox = Sandbox(spark, data_dir)
    topic = FileTopic(sandbox.lake.root / "topic")
    topic.publish(curation.to_messages(sandbox.load("position_readings")))
    return curation.decode_positions(
        curation.to_raw_envelope(topic.read()), "msg_key", "msg_value"
    )


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze positions and return the deduplicated rows."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore("bronze_positions")
    compaction.compact(sandbox.lake.bronze_positions)
    return sandbox.lake.bronze_positions.read()


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of bronze messages: kept, duplicate and rejected by reason."""
    sandbox = Sandbox(spark, data_dir)
    return quarantine.audit_payloads(
        sandbox.load("bronze_positions"), sandbox.lake.rejected_messages
    )


def curate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver positions from the bronze payloads."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.lake.silver_positions.replace(
        curation.curate_positions(sandbox.load("bronze_positions"))
    )
    return sandbox.lake.silver_positions.read()


def curate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver alerts from the archived alerts."""
    return _build_curated_lake(spark, data_dir, "archived_alerts").silver_alerts.read()


def curate_combats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver combats from the archived combat results."""
    return _build_curated_lake(
        spark, data_dir, "archived_combats"
    ).silver_combats.read()
