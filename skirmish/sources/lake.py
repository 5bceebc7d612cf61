"""The layout of the data lake."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skirmish import schemas
from skirmish.sources.changelog import ChangeLog
from skirmish.sources.files import Location
from skirmish.sources.table import AVRO, Table


class Lake:
    """Catalog of all lake tables under one root directory.

    * `bronze/` holds raw rows as ingested, in Avro.
    * `silver/` holds typed, deduplicated rows partitioned by event date.
    * `gold/` holds small aggregates for the dashboard and reports.
    * `summaries/` holds state that lets incremental jobs avoid rescanning history.
    * `quarantine/` holds rejected rows.
    * `feed/` holds rows from the operational tables for the streaming jobs to consume.
    * `live/` holds the tables maintained by the streaming jobs.
    """

    def __init__(self, spark: SparkSession, root: str | Location):
        self.spark = spark
        self.root = Location(spark, str(root))

        self.bronze_positions = self._raw("bronze/positions", schemas.BRONZE_POSITIONS)
        self.bronze_alerts = self._raw("bronze/alerts", schemas.BRONZE_ALERTS)
        self.bronze_combats = self._raw("bronze/combats", schemas.BRONZE_COMBATS)

        self.silver_positions = self._table(
            "silver/positions", schemas.SILVER_POSITIONS, "date", "faction"
        )
        self.silver_alerts = self._table("silver/alerts", schemas.SILVER_ALERTS, "date")
        self.silver_combats = self._table(
            "silver/combats", schemas.SILVER_COMBATS, "date"
        )

        self.positions_per_faction_day = self._table(
            "gold/positions_per_faction_day", schemas.POSITIONS_PER_FACTION_DAY
        )
        self.activity_per_hour = self._table(
            "gold/activity_per_hour", schemas.ACTIVITY_PER_HOUR
        )
        self.volume_by_day_type = self._table(
            "gold/volume_by_day_type", schemas.VOLUME_BY_DAY_TYPE
        )
        self.faction_ranking = self._table(
            "gold/faction_ranking", schemas.FACTION_RANKING
        )
        self.combat_history = self._table("gold/combat_history", schemas.COMBAT_HISTORY)
        self.feed = self.root / "dashboard/feed.json"

        self.device_hours = self._table("summaries/device_hours", schemas.DEVICE_HOURS)
        self.device_sketches = self._table(
            "summaries/device_sketches", schemas.DEVICE_SKETCHES
        )
        self.faction_memberships = self._table(
            "summaries/faction_memberships", schemas.FACTION_MEMBERSHIPS
        )
        self.devices_to_erase = self._table(
            "summaries/devices_to_erase", schemas.DEVICES
        )

        self.rejected_messages = self._table(
            "quarantine/messages", schemas.REJECTED_MESSAGES
        )
        self.refused_alerts = self._table("quarantine/alerts", schemas.REFUSED_ALERTS)
        self.refused_replayed_alerts = self._table(
            "quarantine/replayed_alerts", schemas.REFUSED_ALERTS
        )
        self.untimely_readings = self._table("quarantine/readings", schemas.READINGS)
        self.late_results = self._table("quarantine/late_results", schemas.LATE_RESULTS)

        self.operational_feeds = {
            "alerts": self._table("feed/alerts", schemas.ALERTS),
            "combat_results": self._table("feed/combat_results", schemas.COMBATS),
        }

        self.notifications = self._table(
            "live/notifications", schemas.NOTIFICATIONS, "id_range"
        )
        self.event_time_alerts = self._table(
            "live/event_time_alerts", schemas.EVENT_TIME_ALERTS, "date"
        )
        self.device_state = ChangeLog(
            self._table("live/device_state", schemas.DEVICE_STATE, "bucket"),
            ("device_id",),
        )
        self.faction_activity = self._table(
            "live/faction_activity", schemas.FACTION_ACTIVITY, "date"
        )
        self.live_ranking = self._table("live/faction_ranking", schemas.LIVE_RANKING)
        self.silence_notices = ChangeLog(
            self._table("live/silence_notices", schemas.SILENCE_NOTICES, "date"),
            ("device_id", "last_heard_at"),
        )
        self.unanswered_alerts = self._table(
            "live/unanswered_alerts", schemas.UNANSWERED_ALERTS
        )

    def checkpoint(self, job: str) -> Location:
        """Return the checkpoint directory for a streaming job's offsets and state."""
        return self.root / "_checkpoints" / job

    def _raw(self, path: str, schema: StructType) -> Table:
        return Table(self.root / path, schema, ("ingest_date",), AVRO)

    def _table(self, path: str, schema: StructType, *partition_by: str) -> Table:
        return Table(self.root / path, schema, partition_by)
