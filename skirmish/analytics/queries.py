"""Entry points that run each analytics query on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from skirmish.analytics import (
    alerting,
    audits,
    encounters,
    engagement,
    estimates,
    factions,
    intake,
    movement,
    networks,
    players,
    territory,
)
from skirmish.sources.sandbox import scratch_lake
from skirmish.sources.snapshot import load


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "position_readings")


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "archived_alerts")


def _combats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "archived_combats")


def _union_tables(
    spark: SparkSession, data_dir: str, left_table: str, right_table: str
) -> DataFrame:
    """Union two tables on their common columns."""
    left_df = load(spark, data_dir, left_table)
    right_df = load(spark, data_dir, right_table)
    common_cols = [
        field.name for field in left_df.schema if field in right_df.schema.fields
    ]
    return left_df.select(*common_cols).union(right_df.select(*common_cols))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both the lake and the topic."""
    return intake.find_offset_gaps(
        _union_tables(spark, data_dir, "bronze_positions", "position_messages")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: new, misspelt and mistyped payload fields that the read schema silently drops."""
    return intake.payload_field_drift(load(spark, data_dir, "bronze_positions"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late readings arrive relative to their event date."""
    return intake.late_arrivals(_readings(spark, data_dir))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock offset per device and day."""
    return intake.estimate_clock_offsets(_readings(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily topic partition skew and hot keys for ingested messages."""
    return intake.partition_load(load(spark, data_dir, "bronze_positions"))


def alert_combat_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every alert has exactly one combat, across the database and the lake."""
    alerts = _union_tables(spark, data_dir, "alerts", "archived_alerts")
    return audits.reconcile_alerts_with_combats(
        alerts, _union_tables(spark, data_dir, "combat_results", "archived_combats")
    )


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily alert latency with the detection target."""
    return audits.detection_latency(
        _union_tables(spark, data_dir, "alerts", "archived_alerts")
    )


def resolution_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency from alert to combat result."""
    alerts = _union_tables(spark, data_dir, "alerts", "archived_alerts")
    return audits.resolution_latency(
        alerts, _union_tables(spark, data_dir, "combat_results", "archived_combats")
    )


def alert_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived alert against the last known positions of both devices."""
    return audits.audit_alert_positions(
        _alerts(spark, data_dir), _readings(spark, data_dir)
    )


def event_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters by event time and flag whether their readings arrived together."""
    return encounters.event_time_alerts(_readings(spark, data_dir))


def nearest_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest opponent for each position and count the opponents within alert range."""
    return encounters.nearest_opponent(_readings(spark, data_dir))


def alert_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate alert detection for each candidate radius."""
    return encounters.alert_radius_sweep(_readings(spark, data_dir))


def devices_carried_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device pairs that one player may be carrying to farm wins."""
    return encounters.devices_carried_together(_readings(spark, data_dir))


def alerts_per_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by day of week and hour."""
    return alerting.alerts_per_weekday_hour(_alerts(spark, data_dir))


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player pair's alerts into encounters with a start and end time."""
    return alerting.encounter_episodes(_alerts(spark, data_dir))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that would still trigger a combat under a one-minute cooldown per pair."""
    return alerting.apply_alert_cooldown(_alerts(spark, data_dir))


def notification_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's daily notification count and largest burst."""
    return alerting.notification_load(_alerts(spark, data_dir))


def device_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and speed per player and day."""
    return movement.device_daily_distance(_readings(spark, data_dir))


def impossible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible position changes."""
    return movement.impossible_jumps(_readings(spark, data_dir))


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movements between map cells."""
    return movement.cell_flows(_readings(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify movement tracks for storage, with a 25 m tolerance."""
    return movement.simplify_tracks(_readings(spark, data_dir))


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's stationary locations and dwell times."""
    return movement.stay_points(_readings(spark, data_dir))


def combat_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten map cells per week by combat count."""
    return territory.combat_hotspots(_combats(spark, data_dir))


def territory_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the controlling faction per cell and day, along with the previous holder."""
    return territory.territory_control(_readings(spark, data_dir))


def signal_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find map cells with missed position reports."""
    return territory.signal_dead_zones(_readings(spark, data_dir))


def battle_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster combats into zones by spatial density, leaving noise points unassigned."""
    return territory.battle_zones(_combats(spark, data_dir))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings and count missed reports per session."""
    return engagement.play_sessions(_readings(spark, data_dir))


def low_battery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sustained low-battery periods and how each ended."""
    return engagement.low_battery_episodes(_readings(spark, data_dir))


def peak_concurrent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent players per day."""
    return engagement.peak_concurrent_devices(_readings(spark, data_dir))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active devices, and new devices."""
    return engagement.rolling_active_devices(_readings(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new players."""
    return engagement.weekly_retention(_readings(spark, data_dir))


def faction_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each device's faction membership periods to a scratch table and read them back."""
    table = scratch_lake(spark).faction_memberships
    table.replace(factions.membership_history(_readings(spark, data_dir)))
    return table.read()


def faction_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each faction's win-loss record against every opponent it has faced."""
    return factions.head_to_head(_combats(spark, data_dir))


def faction_standings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the faction ranking as of each day."""
    return factions.standings_by_day(_combats(spark, data_dir))


def faction_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity, alerts, wins and losses per faction and day."""
    return factions.daily_scorecard(
        _readings(spark, data_dir), _alerts(spark, data_dir), _combats(spark, data_dir)
    )


def faction_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of position and active device counts by date, faction and hour."""
    return factions.activity_cube(_readings(spark, data_dir))


def melee_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each minute's pairwise alerts into connected groups of players."""
    return networks.melee_groups(_alerts(spark, data_dir))


def rival_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the all-time player combat graph."""
    return networks.rival_networks(_combats(spark, data_dir))


def player_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's centrality in the encounter graph."""
    return networks.player_influence(_alerts(spark, data_dir))


def play_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who mostly encounter each other."""
    return networks.play_communities(_alerts(spark, data_dir))


def approx_activity_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active devices per hour of day, per day and overall from stored sketches."""
    table = scratch_lake(spark).device_sketches
    table.replace(estimates.device_sketches(_readings(spark, data_dir)))
    return estimates.active_devices(table.read())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the delay between a reading's event time and its arrival."""
    return estimates.estimate_arrival_delay(_readings(spark, data_dir))


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter device ids by reading volume."""
    return estimates.find_heavy_hitter_devices(_readings(spark, data_dir))
