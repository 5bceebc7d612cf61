"""Predict combat win probabilities from historical results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, lit, log

from skirmish.game.curation import ENCOUNTER_KEY, dedupe_combats, distinct_encounters
from skirmish.operators.ranking import keep_first_per_key
from skirmish.scratch import MaterializedTable, materialize, store

# Pseudo-count added to every faction matchup, split evenly between wins and losses.
MATCHUP_PRIOR = 20.0
# Precision of the zero-mean prior on player skill, on the log-odds scale.
SKILL_PRIOR = 1.5

_FACTION_COLUMNS = ["faction_a", "faction_b"]
_DEVICE_COLUMNS = ["device_a", "device_b"]


def with_outcome(
    alerts: DataFrame, combats: DataFrame, train_combats: DataFrame
) -> DataFrame:
    """Add `a_won` (null if there is no result) and `is_test` (true for results not in the training data)."""
    train_keys = distinct_encounters(train_combats).withColumn("is_test", lit(False))
    # Materialize so that adaptive query execution can split alert partitions skewed by a frequent encounter key.
    results = store(
        _winners(combats)
        .join(train_keys, list(ENCOUNTER_KEY), "left")
        .fillna({"is_test": True})
    )
    labelled_alerts = alerts.join(results.lookup, list(ENCOUNTER_KEY), "left").fillna(
        {"is_test": False}
    )
    return labelled_alerts.withColumn("a_won", _a_won()).drop("winner_faction")


class WinnerModel:
    """Model the log-odds of a win as the faction matchup log-odds plus the players' skill difference.

    Skill is estimated from a player's residual wins over the matchup baseline, shrunk towards zero.
    Its coefficient, `trust`, is fitted on leave-one-out predictions for each pairing, so the model
    falls back to the matchups if skill has no predictive value. Matchup and player parameters stay
    in distributed tables.
    """

    def __init__(self, alerts: DataFrame, combats: DataFrame):
        examples = keep_first_per_key(alerts, ENCOUNTER_KEY, ["id"]).join(
            _winners(combats), list(ENCOUNTER_KEY)
        )
        pairings = materialize(
            examples.groupBy(*_DEVICE_COLUMNS, *_FACTION_COLUMNS).agg(
                count_if(_a_won()).alias("wins"), count_if(~_a_won()).alias("losses")
            )
        )
        self._matchups = _matchup_odds(pairings)

        combat_count = col("wins") + col("losses")
        win_prob = _logistic(col("log_odds"))
        residuals = pairings.join(self._matchups.lookup, _FACTION_COLUMNS).select(
            *_DEVICE_COLUMNS,
            (col("wins") - combat_count * win_prob).alias("surplus"),
            (combat_count * win_prob * (1 - win_prob)).alias("evidence"),
        )
        player_residuals = residuals.select("device_a", "surplus", "evidence").union(
            residuals.select("device_b", -col("surplus"), "evidence")
        )
        self._players = store(
            player_residuals.groupBy(col("device_a").alias("device")).agg(
                F.sum("surplus").alias("surplus"), F.sum("evidence").alias("evidence")
            )
        )

        pair_residual = col("surplus")
        pair_variance = col("evidence")
        skill_diff = _skill("a", pair_residual, pair_variance) - _skill(
            "b", -pair_residual, pair_variance
        )
        slope = F.sum(skill_diff * pair_residual) / (
            F.sum(skill_diff * skill_diff * pair_variance) + 1
        )
        self.trust = max(
            self._with_players(residuals).agg(slope).first()[0] or 0.0, 0.0
        )

    def predict(self, alerts: DataFrame) -> DataFrame:
        """Add `p_a_wins`. Unseen players default to average skill, and unseen matchups to even odds."""
        features = self._with_players(
            alerts.join(self._matchups.lookup, _FACTION_COLUMNS, "left")
        )
        log_odds = coalesce("log_odds", lit(0.0)) + self.trust * (
            _skill("a") - _skill("b")
        )
        return features.select(*alerts.columns, _logistic(log_odds).alias("p_a_wins"))

    def _with_players(self, df: DataFrame) -> DataFrame:
        for side in "ab":
            players = self._players.lookup.toDF(
                *(f"{name}_{side}" for name in self._players.rows.columns)
            )
            df = df.join(players, f"device_{side}", "left")
        return df


def _winners(combats: DataFrame) -> DataFrame:
    return dedupe_combats(combats).select(*ENCOUNTER_KEY, "winner_faction")


def _a_won() -> Column:
    return col("winner_faction") == col("faction_a")


def _matchup_odds(pairings: DataFrame) -> MaterializedTable:
    """Compute smoothed log-odds per matchup. Side order is arbitrary, so each combat counts in both orders."""
    mirrored = pairings.select(*reversed(_FACTION_COLUMNS), "losses", "wins")
    odds = (F.sum("wins") + MATCHUP_PRIOR / 2) / (F.sum("losses") + MATCHUP_PRIOR / 2)
    symmetrized = pairings.select(*_FACTION_COLUMNS, "wins", "losses").union(mirrored)
    return store(
        symmetrized.groupBy(*_FACTION_COLUMNS).agg(log(odds).alias("log_odds"))
    )


def _skill(
    side: str,
    held_out_residual: Column | float = 0.0,
    held_out_variance: Column | float = 0.0,
) -> Column:
    residual = col(f"surplus_{side}") - held_out_residual
    variance = col(f"evidence_{side}") - held_out_variance
    return coalesce(residual / (variance + SKILL_PRIOR), lit(0.0))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
