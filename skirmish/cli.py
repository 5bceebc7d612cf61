"""Command-line interface with one sub-command per job.

Each command is a function that takes a `Job`. Its decorator declares the name and options, and its
docstring is the help text.
"""

import argparse
import inspect
import logging
import math
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skirmish import schemas
from skirmish.catalog import get_all_queries
from skirmish.game import curation, marts
from skirmish.plans import (
    adoption,
    archive,
    compaction,
    erasure,
    export,
    gold,
    quarantine,
    reports,
    resolver,
    silver,
    weekly,
)
from skirmish.rules import ALERT_RADIUS_M, REPORT_INTERVAL_MS
from skirmish.scratch import scratch_scope
from skirmish.session import build_session
from skirmish.sources.database import ALERTS, COMBAT_RESULTS, TABLES, Database
from skirmish.sources.files import Location
from skirmish.sources.lake import Lake
from skirmish.sources.topic import open_topic
from skirmish.streaming import chains, detector, devices, factions, ingest, unanswered
from skirmish.streaming.feed import feed_stream, follow_database

# Credentials come from the environment only, which keeps them out of process lists and shell histories.
_CREDENTIAL_ENV_VARS = {
    "user": "SKIRMISH_DATABASE_USER",
    "password": "SKIRMISH_DATABASE_PASSWORD",
}

_READING_STREAM_STARTERS = {
    "event-time-alerts": detector.start_event_time_detector,
    "faction-activity": factions.start_faction_activity,
    "device-state": devices.start_device_state,
    "silent-devices": devices.start_silence_watch,
}


@dataclass(frozen=True)
class Job:
    """Execution context for a command: its parsed `options` and the resources they configure."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.lake)

    @cached_property
    def database(self) -> Database:
        credentials = {
            name: os.environ[env_var]
            for name, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return Database(self.spark, self.options.database, credentials)

    @property
    def feed(self) -> Location | None:
        return Location(self.spark, self.options.feed) if self.options.feed else None

    def messages(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return open_topic(
            self.spark, self.options.topic, self.options.max_per_trigger
        ).stream()

    def new_rows(self, table: str, export_dir: str | None) -> DataFrame:
        """Stream a database table from the Parquet exports in `export_dir` if given, otherwise from the lake's feed."""
        return (
            self.spark.readStream.schema(TABLES[table]).parquet(export_dir)
            if export_dir
            else feed_stream(self.lake, table)
        )


class Option:
    """An `argparse` argument definition. If `env_var` is given, that environment variable can supply the value."""

    def __init__(
        self, flag: str, description: str, env_var: str | None = None, **kwargs: Any
    ):
        self._flag = flag
        self._variable = env_var
        self._details = {
            "help": f"{description} (or ${env_var})" if env_var else description,
            **kwargs,
        }

    def add_to(self, parser: argparse.ArgumentParser) -> None:
        kwargs = self._details
        if self._variable and (env_value := os.environ.get(self._variable)):
            kwargs = {**kwargs, "default": env_value, "required": False}
        parser.add_argument(self._flag, **kwargs)


LAKE = Option("--lake", "root folder of the lake", "SKIRMISH_LAKE", required=True)
DATABASE = Option(
    "--database",
    "JDBC URL of the operational database",
    "SKIRMISH_DATABASE",
    required=True,
)
TOPIC = Option(
    "--topic", "kafka://host:port/name, or a folder", "SKIRMISH_TOPIC", required=True
)
FEED = Option(
    "--feed", "file for the dashboard feed, if not the lake's own", "SKIRMISH_FEED"
)
TRIGGER_INTERVAL = Option(
    "--every",
    "keep running at this interval, instead of catching up once",
    type=float,
    metavar="SECONDS",
)
BATCH_LIMIT = Option(
    "--max-per-trigger",
    "most Kafka offsets, or files, in one batch",
    type=int,
    metavar="N",
)
STREAMING_OPTIONS = (TOPIC, LAKE, TRIGGER_INTERVAL, BATCH_LIMIT)

_commands: dict[str, tuple[Callable[[Job], None], Sequence[Option]]] = {}


def command(name: str, *options: Option):
    """Register the decorated function as a sub-command."""

    def register(handler: Callable[[Job], None]):
        _commands[name] = (handler, options)
        return handler

    return register


@command("create-tables", DATABASE)
def create_tables(job: Job) -> None:
    """Create whichever operational tables are missing."""
    job.database.create_tables()


@command(
    "publish", Option("--table", "Parquet table of readings", required=True), TOPIC
)
def publish(job: Job) -> None:
    """Replay a table of readings to the topic."""
    readings = job.spark.read.schema(schemas.READINGS).parquet(job.options.table)
    open_topic(job.spark, job.options.topic).publish(curation.to_messages(readings))


@command("ingest", *STREAMING_OPTIONS)
def ingest_messages(job: Job) -> None:
    """Land the topic's messages in bronze."""
    ingest.start_raw_ingest(
        job.messages(), job.lake, job.options.every
    ).awaitTermination()


@command("curate", *STREAMING_OPTIONS)
def curate_messages(job: Job) -> None:
    """Add the topic's readings straight to silver."""
    ingest.start_curation(
        job.messages(), job.lake, job.options.every
    ).awaitTermination()


@command(
    "detect",
    *STREAMING_OPTIONS,
    DATABASE,
    Option(
        "--radius",
        "alert radius in metres",
        "SKIRMISH_RADIUS",
        type=float,
        default=ALERT_RADIUS_M,
    ),
    Option(
        "--per-trigger",
        "pair the messages of each trigger and keep no state",
        action="store_true",
    ),
    Option(
        "--max-apart",
        "with --per-trigger, do not pair messages that arrived further apart than this; inf pairs all",
        type=float,
        default=REPORT_INTERVAL_MS / 1000,
        metavar="SECONDS",
    ),
)
def detect(job: Job) -> None:
    """Store an alert whenever opposing players come near each other."""
    start_stream = detector.start_detector
    if job.options.per_trigger:
        max_apart_ms = (
            None
            if math.isinf(job.options.max_apart)
            else round(1000 * job.options.max_apart)
        )
        start_stream = partial(
            detector.start_trigger_detector, max_apart_ms=max_apart_ms
        )
    start_stream(
        job.messages(), job.database, job.lake, job.options.radius, job.options.every
    ).awaitTermination()


@command("resolve", DATABASE, LAKE, TRIGGER_INTERVAL)
def resolve(job: Job) -> None:
    """Turn new alerts into combat results and notifications."""
    if job.options.every is None:
        resolver.resolve_new_alerts(job.database, job.lake)
    else:
        resolver.poll_alerts(job.database, job.lake, job.options.every)


@command(
    "watch",
    Option("table", "the live table to keep", choices=_READING_STREAM_STARTERS),
    *STREAMING_OPTIONS,
)
def watch(job: Job) -> None:
    """Keep one of the live tables about bracelets current from the topic."""
    start_stream = _READING_STREAM_STARTERS[job.options.table]
    start_stream(
        curation.to_readings(job.messages()), job.lake, every_s=job.options.every
    ).awaitTermination()


@command("follow", DATABASE, LAKE, TRIGGER_INTERVAL)
def follow(job: Job) -> None:
    """Add the new rows of both operational tables to the lake's feed."""
    follow_database(job.database, job.lake)
    while job.options.every is not None:
        time.sleep(job.options.every)
        follow_database(job.database, job.lake)


RESULTS = Option(
    "--results",
    "folder that receives Parquet exports of new combat results, if not the lake's feed",
)


@command("watch-ranking", RESULTS, LAKE, TRIGGER_INTERVAL)
def watch_ranking(job: Job) -> None:
    """Keep the live faction ranking current."""
    results = job.new_rows(COMBAT_RESULTS, job.options.results)
    factions.start_live_ranking(results, job.lake, job.options.every).awaitTermination()


@command(
    "watch-answers",
    Option(
        "--alerts",
        "folder that receives Parquet exports of new alerts, if not the lake's feed",
    ),
    RESULTS,
    LAKE,
    TRIGGER_INTERVAL,
    Option(
        "--lateness",
        "seconds to wait for stragglers",
        type=float,
        default=unanswered.ALLOWED_LATENESS_MS / 1000,
    ),
)
def watch_answers(job: Job) -> None:
    """Flag alerts that get no combat result within five minutes."""
    alerts = job.new_rows(ALERTS, job.options.alerts)
    results = job.new_rows(COMBAT_RESULTS, job.options.results)
    lateness_ms = round(1000 * job.options.lateness)
    unanswered.start_answer_watch(
        alerts, results, job.lake, job.options.every, lateness_ms
    ).awaitTermination()


@command("live-ranking", DATABASE, LAKE, TRIGGER_INTERVAL)
def live_ranking(job: Job) -> None:
    """Run resolve, follow and watch-ranking in turn."""
    chains.keep_ranking_live(job.database, job.lake, job.options.every)


@command("rank", TOPIC, LAKE, DATABASE, BATCH_LIMIT)
def rank(job: Job) -> None:
    """Carry the topic's messages through detection, resolution and the archive to the faction ranking."""
    detector.start_detector(job.messages(), job.database, job.lake).awaitTermination()
    marts.top_factions(chains.rank_detected_alerts(job.database, job.lake)).show(
        truncate=False
    )


@command("archive", DATABASE, LAKE)
def archive_database(job: Job) -> None:
    """Move the operational alerts and combat results into bronze."""
    archive.archive_and_purge(job.database, job.lake)


@command(
    "adopt", Option("--source", "bronze folder of the other lake", required=True), LAKE
)
def adopt(job: Job) -> None:
    """Copy a bronze zone that other tools wrote into this lake."""
    adoption.import_bronze(Location(job.spark, job.options.source), job.lake)


@command("silver", LAKE)
def rebuild_silver(job: Job) -> None:
    """Rebuild the silver zone from bronze."""
    silver.rebuild_silver(job.lake)


@command("gold", LAKE, FEED)
def build_gold(job: Job) -> None:
    """Rebuild the gold tables and the dashboard feed from silver."""
    gold.build_marts(job.lake, job.feed)


@command("reports", LAKE)
def print_reports(job: Job) -> None:
    """Print the four standing reports."""
    reports.run_reports(job.lake)


@command(
    "weekly",
    LAKE,
    FEED,
    Option(
        "--database",
        "JDBC URL of the operational database, for the archive stage",
        "SKIRMISH_DATABASE",
    ),
    Option(
        "--stages",
        "the stages to run",
        nargs="+",
        choices=weekly.STAGES,
        default=weekly.STAGES,
    ),
)
def run_weekly(job: Job) -> None:
    """Run archive, silver, gold and reports in order."""
    database = job.database if job.options.database else None
    weekly.run_weekly(database, job.lake, job.options.stages, job.feed)


@command(
    "refresh",
    LAKE,
    FEED,
    Option(
        "--days",
        "the ingest dates to take from bronze",
        nargs="+",
        type=date.fromisoformat,
        required=True,
    ),
)
def refresh(job: Job) -> None:
    """Merge some days of bronze into silver positions and update the position marts."""
    bronze_messages = job.lake.bronze_positions.read(
        [day.isoformat() for day in job.options.days]
    )
    gold.refresh_marts(job.lake, curation.decode_positions(bronze_messages), job.feed)


@command("merge-combats", DATABASE, LAKE, FEED)
def merge_combats(job: Job) -> None:
    """Merge the operational results into silver combats and update the combat marts."""
    gold.refresh_combat_marts(job.lake, job.database.read(COMBAT_RESULTS), job.feed)


@command(
    "compact",
    LAKE,
    Option(
        "--since",
        "first ingest date to compact",
        type=date.fromisoformat,
        default=date.min,
    ),
    Option(
        "--before",
        "first ingest date to leave alone; by default yesterday",
        type=date.fromisoformat,
    ),
)
def compact(job: Job) -> None:
    """Rewrite the small files of bronze positions into large ones."""
    cutoff_date = job.options.before or datetime.now(UTC).date() - timedelta(days=1)
    compaction.compact(job.lake.bronze_positions, job.options.since, cutoff_date)


@command(
    "erase-dormant",
    LAKE,
    FEED,
    Option(
        "--hours",
        "how long a player must be away",
        type=float,
        default=erasure.DORMANCY / timedelta(hours=1),
    ),
)
def erase_dormant(job: Job) -> None:
    """Erase the positions and fights of players who have left from bronze, silver and gold."""
    erasure.erase_dormant_players(
        job.lake, timedelta(hours=job.options.hours), job.feed
    )


@command(
    "audit",
    LAKE,
    Option("--rows", "how many of the latest days to print", type=int, default=31),
)
def audit(job: Job) -> None:
    """Quarantine the bronze messages that silver rejects, and print each day's tally."""
    daily_counts = quarantine.audit_payloads(
        job.lake.bronze_positions.read(), job.lake.rejected_messages
    )
    daily_counts.orderBy("ingest_date", ascending=False).show(
        job.options.rows, truncate=False
    )


@command(
    "export",
    LAKE,
    Option("--output", "new folder for the snapshot", required=True),
    Option(
        "--database",
        "JDBC URL of the operational database, to include its tables",
        "SKIRMISH_DATABASE",
    ),
    Option(
        "--since",
        "first ingest date to export",
        type=date.fromisoformat,
        default=date.min,
    ),
    Option(
        "--before",
        "first ingest date to leave out",
        type=date.fromisoformat,
        default=date.max,
    ),
)
def export_snapshot(job: Job) -> None:
    """Take a snapshot of bronze and the database."""
    database = job.database if job.options.database else None
    export.export_snapshot(
        job.lake, database, job.options.output, job.options.since, job.options.before
    )


@command(
    "query",
    Option("name", "one of: %(choices)s", choices=get_all_queries(), metavar="NAME"),
    Option("--snapshot", "folder of exported tables", required=True),
    Option("--output", "new folder for the whole result, as Parquet"),
    Option(
        "--rows",
        "how many rows to print if there is no output folder",
        type=int,
        default=20,
    ),
)
def query(job: Job) -> None:
    """Run an analysis or a model, or rehearse a job, on a snapshot."""
    result = get_all_queries()[job.options.name](job.spark, job.options.snapshot)
    if job.options.output:
        result.write.parquet(job.options.output)
    else:
        result.show(job.options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="skirmish", description="The data jobs of a location game."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in options:
            option.add_to(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.command)
    handler, _ = _commands[options.command]
    with scratch_scope():
        handler(Job(spark, options))
