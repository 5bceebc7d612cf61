"""Gold-layer aggregates and recurring reports, computed from silver tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from skirmish.functions.clock import is_weekend
from skirmish.game.curation import with_calendar
from skirmish.operators.ranking import sort_by_key, sort_by_measure

TOP_FACTIONS = 20
TOP_HOURS = 5


def positions_per_faction_day(positions: DataFrame) -> DataFrame:
    """Count readings per date and faction."""
    return positions.groupBy("date", "faction").agg(count("*").alias("nb_positions"))


def device_hours(positions: DataFrame) -> DataFrame:
    """Return the distinct hours of the day in which each device has reported."""
    return with_calendar(positions).select("hour", "device_id").distinct()


def activity_per_hour(active_hours: DataFrame) -> DataFrame:
    """Return the exact distinct device count per hour of the day, given the output of `device_hours`."""
    return sort_by_key(
        active_hours.groupBy("hour").agg(count("*").alias("active_devices")), "hour"
    )


def volume_by_day_type(daily_counts: DataFrame) -> DataFrame:
    """Roll up the output of `positions_per_faction_day` into weekday and weekend totals."""
    by_day_type = daily_counts.groupBy(is_weekend("date").alias("is_weekend"))
    return sort_by_key(
        by_day_type.agg(F.sum("nb_positions").alias("nb_positions")), "is_weekend"
    )


def positions_per_faction(daily_counts: DataFrame) -> DataFrame:
    """Roll up the output of `positions_per_faction_day` by faction, most active first."""
    totals = daily_counts.groupBy("faction").agg(
        F.sum("nb_positions").alias("total_positions")
    )
    return sort_by_measure(totals, "total_positions", "faction")


def faction_ranking(combats: DataFrame) -> DataFrame:
    """Rank factions by win count, descending. Factions with no wins are omitted."""
    wins = combats.groupBy("winner_faction").agg(count("*").alias("nb_wins"))
    return sort_by_measure(wins, "nb_wins", "winner_faction")


def top_factions(ranking: DataFrame, k: int = TOP_FACTIONS) -> DataFrame:
    """Return the top `k` factions from a stored ranking."""
    return sort_by_measure(ranking, "nb_wins", "winner_faction").limit(k)


def combat_history(combats: DataFrame) -> DataFrame:
    """Count combats per date. Dates with no combats are omitted."""
    return sort_by_key(
        combats.groupBy("date").agg(count("*").alias("nb_combats")), "date"
    )


def alerts_by_day_type(alerts: DataFrame) -> DataFrame:
    """Count weekday and weekend alerts, in that order."""
    counts = (
        with_calendar(alerts).groupBy("is_weekend").agg(count("*").alias("nb_alerts"))
    )
    return sort_by_key(counts, "is_weekend")


def alerts_per_hour(alerts: DataFrame) -> DataFrame:
    """Count alerts per hour of the day."""
    return with_calendar(alerts).groupBy("hour").agg(count("*").alias("nb_alerts"))


def busiest_alert_hours(alerts: DataFrame, k: int = TOP_HOURS) -> DataFrame:
    """Return the `k` hours of the day with the most alerts."""
    return sort_by_measure(alerts_per_hour(alerts), "nb_alerts", "hour").limit(k)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, storing each table's name in `label_col`. Missing columns are null."""
    labeled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table."""
    counts = {name: df.agg(count("*").alias("nb_rows")) for name, df in tables.items()}
    return union_with_label("table_name", counts)
