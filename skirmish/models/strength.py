"""Estimate faction strength with the Bradley-Terry model.

Factions are free text with unbounded cardinality, so the model is a table with one row per faction.
It is fitted by Newton's method, with each step solved by conjugate gradients. An iteration is one join with
the matchups and one aggregation. Only the few scalar metrics the solver needs are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cosh,
    count,
    exp,
    expr,
    inline,
    lit,
    log,
    struct,
)

from skirmish.scratch import MaterializedTable, store

_MAX_ITERATIONS = 500
# Newton's method converges quadratically, so an exact step this small leaves an error below 0.01%.
_CONVERGENCE_TOLERANCE = 0.005
_ROUGH_STEP, _ROUGH, _EXACT = 0.3, 1e-3, 1e-16


def faction_strength(combats: DataFrame) -> DataFrame:
    """Estimate each faction's `strength` s, such that it beats one of strength t with probability s / (s + t).

    Each faction is regularised with one draw against strength 1, so undefeated factions get a finite estimate.
    """
    sides = (
        ("winner_faction", "loser_faction", 1),
        ("loser_faction", "winner_faction", 0),
    )
    side_results = [
        struct(col(a).alias("faction"), col(b).alias("rival"), lit(won).alias("won"))
        for a, b, won in sides
    ]
    matchups = store(
        combats.filter(col("winner_faction") != col("loser_faction"))
        .select(inline(array(*side_results)))
        .groupBy("faction", "rival")
        .agg(count("*").alias("bouts"), F.sum("won").alias("wins"))
    )
    totals = store(
        matchups.rows.groupBy("faction").agg(
            F.sum("bouts").alias("nb_combats"), F.sum("wins").alias("nb_wins")
        )
    )
    odds = (col("nb_wins") + 0.5) / (col("nb_combats") - col("nb_wins") + 0.5)
    log_strengths = totals.rows.select("faction", (0.8 * log(odds)).alias("level"))
    tolerance = _ROUGH
    previous = None
    for _ in range(_MAX_ITERATIONS):
        solution = _newton_step(
            matchups.rows, log_strengths, totals.is_small, tolerance
        )
        if previous:
            previous.release()
        max_step = solution.metrics["longest"] or 0.0
        previous = solution
        damping = (
            math.log1p(2 * max_step) / (2 * max_step) if max_step > _ROUGH_STEP else 1.0
        )
        log_strengths = solution.rows.select(
            "faction", (col("level") + damping * col("step")).alias("level")
        )
        if max_step < _CONVERGENCE_TOLERANCE and tolerance == _EXACT:
            return totals.rows.join(
                log_strengths.select("faction", exp("level").alias("strength")),
                "faction",
            )
        if max_step < _ROUGH_STEP:
            tolerance = _EXACT
    raise RuntimeError(f"strengths did not settle in {_MAX_ITERATIONS} steps")


def _newton_step(
    matchups: DataFrame, log_strengths: DataFrame, broadcast: bool, tolerance: float
) -> MaterializedTable:
    """Return each faction's log strength (`level`) and its Newton `step` on the log-likelihood.

    Uses the preconditioned conjugate gradient recurrences of Chronopoulos and Gear (1989), which need
    one pass per iteration.
    """

    def join_matchups(df: DataFrame, *columns: str) -> DataFrame:
        lookup = df.select("faction", *columns)
        lookup = F.broadcast(lookup) if broadcast else lookup
        return matchups.join(lookup, "faction").join(
            lookup.toDF("rival", *(f"their_{c}" for c in columns)), "rival"
        )

    log_odds = col("level") - col("their_level")
    weight = col("bouts") * _logistic_derivative(log_odds)
    scaled_residual = col("residual") / col("diagonal")
    state = _sum_terms_by_faction(
        log_strengths.withColumns(
            {
                "residual": 0.5 - _logistic(col("level")),
                "diagonal": _logistic_derivative(col("level")),
            }
        ),
        join_matchups(log_strengths, "level").withColumns(
            {
                "residual": col("wins") - col("bouts") * _logistic(log_odds),
                "diagonal": weight,
            }
        ),
        ["residual", "diagonal"],
    ).withColumns(dict.fromkeys(("step", "direction", "image"), lit(0.0)))

    previous, initial_error, alpha = None, None, 1.0
    for _ in range(_MAX_ITERATIONS):
        state = state.withColumn("guess", scaled_residual)
        current = store(
            _sum_terms_by_faction(
                state.withColumn(
                    "pull", _logistic_derivative(col("level")) * col("guess")
                ),
                join_matchups(state, "level", "guess").withColumn(
                    "pull", weight * expr("guess - their_guess")
                ),
                ["pull"],
            ),
            error=F.sum(col("residual") * col("guess")),
            bend=F.sum(col("pull") * col("guess")),
            longest=F.max(F.abs("step")),
        )
        error = current.metrics["error"] or 0.0
        initial_error = initial_error or error
        beta = error / previous.metrics["error"] if previous else 0.0
        if previous:
            previous.release()
        if error <= tolerance * initial_error:
            return current
        previous = current
        alpha = error / (current.metrics["bend"] - beta * error / alpha)
        state = (
            current.rows.withColumn(
                "direction", scaled_residual + beta * col("direction")
            )
            .withColumn("image", col("pull") + beta * col("image"))
            .withColumn("step", col("step") + alpha * col("direction"))
            .withColumn("residual", col("residual") - alpha * col("image"))
        )
    raise RuntimeError(
        f"a step of the strengths was not found in {_MAX_ITERATIONS} iterations"
    )


def _sum_terms_by_faction(
    factions: DataFrame, terms: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per faction, with the sum of its `terms` added to the given `columns`."""
    combined = factions.unionByName(
        terms.select("faction", *columns), allowMissingColumns=True
    )
    return combined.groupBy("faction").agg(
        *(F.sum(name).alias(name) for name in factions.columns[1:])
    )


def _logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _logistic_derivative(value: Column) -> Column:
    """Return the derivative of the logistic function."""
    return 0.5 / (1 + cosh(value))
