"""Entry points that train and apply each model on a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skirmish.game.curation import dedupe_combats
from skirmish.models import (
    churn,
    elo,
    motion,
    outcomes,
    segments,
    spoofing,
    strength,
    traffic,
)
from skirmish.sources.snapshot import load


def _load_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "archived_alerts"), load(
        spark, data_dir, "archived_combats"
    )


def faction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each faction's strength, adjusted for the opponents it faced."""
    return strength.faction_strength(
        dedupe_combats(load(spark, data_dir, "archived_combats"))
    )


def predict_combat_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archive and return the win probability and actual outcome of each operational alert."""
    train_alerts, train_combats = _load_archive(spark, data_dir)
    predictions = outcomes.WinnerModel(train_alerts, train_combats).predict(
        load(spark, data_dir, "alerts")
    )
    labelled_predictions = outcomes.with_outcome(
        predictions, load(spark, data_dir, "combat_results"), train_combats
    )
    return labelled_predictions.select(
        col("id").alias("alert_id"), "p_a_wins", "a_won", "is_test"
    )


def predict_player_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's churn probability and actual outcome for the last week."""
    return churn.predict_player_churn(load(spark, data_dir, "position_readings"))


def forecast_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual message counts for each hour of the last week."""
    return traffic.forecast_hourly_load(load(spark, data_dir, "position_readings"))


def predict_next_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's next reported position throughout the last week."""
    return motion.predict_next_position(load(spark, data_dir, "position_readings"))


def play_style_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four play styles by mean speed and fraction of stationary steps."""
    return segments.play_style_segments(load(spark, data_dir, "position_readings"))
