"""Faction membership, standings and activity metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lag,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    try_element_at,
)

from skirmish.game import curation
from skirmish.game.curation import READING_KEY, faction_or_null
from skirmish.game.marts import union_with_label
from skirmish.operators.sequences import runs


def membership_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's reported faction."""
    reported_factions = (
        curation.filter_valid_positions(readings)
        .filter(col("faction") != "")
        .groupBy(*READING_KEY)
        .agg(F.min("faction").alias("faction"))
    )
    return runs(reported_factions, ["device_id"], "faction").select(
        "device_id",
        col("start_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        "faction",
        col("previous").alias("previous_faction"),
        col("nb_rows").alias("nb_readings"),
    )


def _combat_perspectives() -> Column:
    """Explode a combat into a winner row and a loser row with `faction`, `opponent` and `won` columns."""

    def build_side(role: str, opponent_role: str) -> Column:
        faction_cols = col(f"{role}_faction").alias("faction"), col(
            f"{opponent_role}_faction"
        ).alias("opponent")
        return struct(*faction_cols, lit(role == "winner").alias("won"))

    return inline(array(build_side("winner", "loser"), build_side("loser", "winner")))


def head_to_head(combats: DataFrame) -> DataFrame:
    """Compute each faction's win-loss record against every other faction it has fought."""
    return (
        curation.dedupe_combats(combats)
        .filter(col("winner_faction") != col("loser_faction"))
        .select("ts", _combat_perspectives())
        .groupBy("faction", "opponent")
        .agg(
            count_if("won").alias("nb_wins"),
            count_if(~col("won")).alias("nb_losses"),
            (count_if("won") / count("*")).alias("win_rate"),
            F.max("ts").alias("last_ts"),
        )
    )


def standings_by_day(combats: DataFrame) -> DataFrame:
    """Rank all factions that have fought so far by cumulative wins, for each date with a combat."""
    daily_wins = (
        curation.curate_combats(combats)
        .select("date", _combat_perspectives())
        .groupBy("date", "faction")
        .agg(count_if("won").alias("nb_wins"))
    )
    # Both collections are bounded: at most one entry per date.
    combat_dates = daily_wins.agg(collect_set("date")).scalar()
    faction_history = daily_wins.groupBy("faction").agg(
        F.min("date").alias("debut"),
        map_from_entries(collect_list(struct("date", "nb_wins"))).alias("wins"),
    )
    faction_window = Window.partitionBy("faction").orderBy("date")
    rank_window = Window.partitionBy("date").orderBy(desc("total_wins"), "faction")
    return (
        faction_history.withColumn("dates", combat_dates)
        .withColumn("date", explode("dates"))
        .filter(col("date") >= col("debut"))
        .select(
            "date",
            "faction",
            coalesce(try_element_at("wins", "date"), lit(0)).alias("nb_wins"),
        )
        .withColumn("total_wins", F.sum("nb_wins").over(faction_window))
        .withColumn("place", row_number().over(rank_window))
        .withColumn("places_gained", lag("place").over(faction_window) - col("place"))
    )


def daily_scorecard(
    readings: DataFrame, alerts: DataFrame, combats: DataFrame
) -> DataFrame:
    """Count positions, devices, alerts, wins and losses per faction and day."""
    group_cols = ["date", faction_or_null().alias("faction")]
    metrics_by_source = {
        "presence": curation.curate_readings(readings)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("nb_positions"),
            count_distinct("device_id").alias("nb_devices"),
        ),
        "alerts": curation.curate_alerts(alerts)
        .select("date", explode(array("faction_a", "faction_b")).alias("faction"))
        .groupBy(*group_cols)
        .agg(count("*").alias("nb_alerts")),
        "combats": curation.curate_combats(combats)
        .select("date", _combat_perspectives())
        .groupBy(*group_cols)
        .agg(
            count_if("won").alias("nb_wins"), count_if(~col("won")).alias("nb_losses")
        ),
    }
    count_cols = ("nb_positions", "nb_devices", "nb_alerts", "nb_wins", "nb_losses")
    return (
        union_with_label("part", metrics_by_source)
        .groupBy("date", "faction")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
        .withColumn("wins_per_device", try_divide("nb_wins", "nb_devices"))
    )


def activity_cube(readings: DataFrame) -> DataFrame:
    """Count readings and exact distinct devices over a cube of date, faction and hour.

    `pooled` is the grouping ID, a bitmask of rolled-up dimensions (date = 4, faction = 2, hour = 1).
    Readings are pre-aggregated by device and these dimensions before the cube expands each row eightfold.
    """
    dimensions = ("date", "faction", "hour")
    return (
        curation.with_calendar(curation.curate_readings(readings))
        .groupBy(*dimensions, "device_id")
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("pooled"),
            F.sum("count").alias("nb_positions"),
            count_distinct("device_id").alias("active_devices"),
        )
        .select("pooled", *dimensions, "nb_positions", "active_devices")
    )
