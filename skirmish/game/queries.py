"""Standalone queries that run each step of the game pipeline against a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from skirmish.game import curation, marts
from skirmish.operators import ranking
from skirmish.rules import REPORT_INTERVAL_MS
from skirmish.scratch import materialize
from skirmish.sources.snapshot import SCHEMAS, load

_RECORD_KEY = ("topic", "msg_partition", "msg_offset")


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curate_readings(load(spark, data_dir, "position_readings"))


def _encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.distinct_encounters(load(spark, data_dir, "archived_alerts"))


def _combats(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curate_combats(load(spark, data_dir, "archived_combats"))


def raw_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert topic messages to the bronze schema."""
    return curation.to_raw_envelope(load(spark, data_dir, "position_messages"))


def decode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message and flag whether it passes silver validation."""
    decoded = curation.decode_positions(
        load(spark, data_dir, "position_messages"), *_RECORD_KEY
    )
    return decoded.withColumn("is_valid", curation.is_valid_position())


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have a device ID and a timestamp."""
    return curation.filter_valid_positions(load(spark, data_dir, "position_readings"))


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event time and date to each reading, based on the device clock."""
    return curation.with_event_time(load(spark, data_dir, "position_readings"))


def with_archive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date under which each operational alert will be archived."""
    return curation.with_archive_date(load(spark, data_dir, "alerts"))


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour, day of week and day type of each reading."""
    return curation.with_calendar(
        load(spark, data_dir, "position_readings").select("device_id", "ts")
    )


def dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid readings by device and timestamp."""
    return curation.dedupe_positions(valid_positions(spark, data_dir))


def dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate operational alerts by encounter."""
    return curation.dedupe_alerts(load(spark, data_dir, "alerts"))


def dedupe_combats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate operational combat results by encounter."""
    return curation.dedupe_combats(load(spark, data_dir, "combat_results"))


def positions_per_faction_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per date and faction."""
    return marts.positions_per_faction_day(_positions(spark, data_dir))


def positions_per_faction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per faction, most active first."""
    return marts.positions_per_faction(positions_per_faction_day(spark, data_dir))


def volume_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekday and weekend readings."""
    return marts.volume_by_day_type(positions_per_faction_day(spark, data_dir))


def activity_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per hour of the day."""
    return marts.activity_per_hour(marts.device_hours(valid_positions(spark, data_dir)))


def faction_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank factions by archived wins."""
    return marts.faction_ranking(_combats(spark, data_dir))


def top_factions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty factions with the most archived wins."""
    return marts.top_factions(faction_ranking(spark, data_dir))


def combat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived combats per date."""
    return marts.combat_history(_combats(spark, data_dir))


def alerts_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived alerts on weekdays and weekends."""
    return marts.alerts_by_day_type(_encounters(spark, data_dir))


def alerts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived alerts per hour of the day."""
    return marts.alerts_per_hour(_encounters(spark, data_dir))


def busiest_alert_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the most archived alerts."""
    return marts.busiest_alert_hours(_encounters(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each snapshot table."""
    return marts.row_counts({table: load(spark, data_dir, table) for table in SCHEMAS})


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort operational alerts by `id` (insertion order)."""
    return ranking.sort_by_key(load(spark, data_dir, "alerts"), "id")


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by their number of valid readings."""
    reading_counts = (
        valid_positions(spark, data_dir)
        .groupBy("device_id")
        .agg(count("*").alias("nb_readings"))
    )
    return ranking.sort_by_measure(reading_counts, "nb_readings", "device_id")
