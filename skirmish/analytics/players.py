"""Per-player performance metrics. The input is `skirmish.game.resolution.duels`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, struct, when

from skirmish.operators.ranking import top_per_group
from skirmish.operators.sequences import runs

TOP_PLAYERS = 10


def leaderboard(duels: DataFrame, k: int = TOP_PLAYERS) -> DataFrame:
    """Return the top `k` players per faction by wins. Players who changed faction are ranked separately in each."""
    player_stats = duels.groupBy("faction", "device_id").agg(
        count_if("won").alias("nb_wins"),
        count_if(~col("won")).alias("nb_losses"),
        count_distinct(when(col("won"), col("opponent"))).alias("nb_beaten"),
    )
    order_by = [desc("nb_wins"), "nb_losses", "device_id"]
    top_players = top_per_group(
        player_stats.filter(col("nb_wins") > 0), ["faction"], order_by, k
    )
    return top_players.select(
        "faction", "place", "device_id", "nb_wins", "nb_losses", "nb_beaten"
    )


def win_streaks(duels: DataFrame) -> DataFrame:
    """Return each player's longest win streak, its start time, and their current streak."""
    streak_length = when(col("won"), col("nb_rows")).otherwise(0)
    first_longest_streak = F.min(when(col("won"), struct(-col("nb_rows"), "start_ts")))
    return (
        runs(duels, ["device_id"], "won", tie_break=["device_a", "device_b"])
        .groupBy("device_id")
        .agg(
            F.sum("nb_rows").alias("nb_duels"),
            F.sum(streak_length).alias("nb_wins"),
            F.max(streak_length).alias("longest_streak"),
            first_longest_streak["start_ts"].alias("streak_start_ts"),
            F.max(when(col("next_ts").isNull(), streak_length)).alias("current_streak"),
        )
    )
