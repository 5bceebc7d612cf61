"""Elo ratings, updated once a day."""

from collections.abc import Iterator
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode,
    size,
    sort_array,
)

from skirmish.functions.clock import DAY_MS, floor_div
from skirmish.scratch import scratch_folder, store

INITIAL_RATING = 1500.0
K_FACTOR = 32.0
# A rating difference of this many points corresponds to 10:1 odds.
RATING_SCALE = 400.0


def player_ratings(duels: DataFrame) -> DataFrame:
    """Return each player's `rating` after all of their duels, with `nb_duels` and `nb_dates`.

    Each daily update uses the mean residual (actual minus expected score) of that day's duels, based on
    start-of-day ratings. Each step processes in parallel all days whose players have no earlier day pending.
    It appends the updated ratings to a history table, with `due` set to the player's next active day.
    """
    matchups = duels.groupBy(
        floor_div("ts", DAY_MS).alias("day"), "device_id", "opponent"
    ).agg(count("*").alias("bouts"), count_if("won").alias("wins"))
    # Store sorted by day so that each step reads only its own days.
    matchups = store(matchups.hint("rebalance", "day").sortWithinPartitions("day"))
    players = matchups.rows.groupBy("device_id")
    player_stats = store(
        players.agg(
            F.sum("bouts").alias("nb_duels"), count_distinct("day").alias("nb_dates")
        )
    )
    initial_ratings = players.agg(
        lit(INITIAL_RATING).alias("rating"),
        sort_array(collect_set("day")).alias("days"),
    )

    history_path = str(scratch_folder(duels.sparkSession, "ratings"))
    reader = duels.sparkSession.read.schema(
        "device_id string, rating double, days array<long>, due long"
    )

    def append_ratings(ratings: DataFrame) -> None:
        ratings.withColumn("due", get("days", 0)).sortWithinPartitions(
            "due"
        ).write.parquet(history_path, mode="append")

    expected_score = 1 / (
        1 + F.pow(lit(10.0), (col("opposing") - col("rating")) / RATING_SCALE)
    )
    residual = (col("wins") - col("bouts") * expected_score).alias("surprise")
    updated_rating = (
        F.max("rating") + K_FACTOR * F.sum("surprise") / F.sum("bouts")
    ).alias("rating")

    append_ratings(initial_ratings)
    for days in _schedule_days(reader.parquet(history_path)):
        active_players = reader.parquet(history_path).filter(col("due").isin(*days))
        # A step has at most one rating per player, so the measured size of `player_stats` bounds both broadcasts.
        current_ratings = active_players.select("device_id", "rating")
        current_ratings = (
            broadcast(current_ratings) if player_stats.is_small else current_ratings
        )
        residuals = (
            matchups.rows.filter(col("day").isin(*days))
            .join(current_ratings, "device_id")
            .join(current_ratings.toDF("opponent", "opposing"), "opponent")
            .select("device_id", "bouts", residual)
        )
        by_player = active_players.unionByName(
            residuals, allowMissingColumns=True
        ).groupBy("device_id")
        append_ratings(
            by_player.agg(
                updated_rating, F.max(F.slice("days", 2, size("days"))).alias("days")
            )
        )
    matchups.release()
    final_ratings = reader.parquet(history_path).filter(col("due").isNull())
    return final_ratings.select("device_id", "rating").join(
        player_stats.rows, "device_id"
    )


def _schedule_days(players: DataFrame) -> Iterator[tuple[int, ...]]:
    """Yield each step's days in topological order. Only the day dependency graph is collected to the driver."""
    player_days = players.select(posexplode("days").alias("place", "day"), "days")
    dependencies = player_days.groupBy("day").agg(
        collect_set(get("days", col("place") - 1))
    )
    sorter = TopologicalSorter(dict(dependencies.collect()))
    sorter.prepare()
    while days := sorter.get_ready():
        yield days
        sorter.done(*days)
