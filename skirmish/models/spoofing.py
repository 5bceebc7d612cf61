"""Rank devices by how far their movement, reporting intervals and results deviate from the population baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    max_by,
    nullif,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from skirmish.analytics.movement import compute_steps, is_impossible_jump
from skirmish.functions.clock import SECOND_MS
from skirmish.operators.running import distribution
from skirmish.scratch import materialize

SPRINT_MPS = 12.0
INTERVAL_TOLERANCE_MS = 10 * SECOND_MS

# Each signal is the fraction of a device's steps or duels that match a suspicious pattern.
SIGNALS = ("jumps", "speeding", "frozen", "off_beat", "farmed", "thrown")

_RANK_PRECISION = 10_000


def spoofing_scores(readings: DataFrame, duels: DataFrame) -> DataFrame:
    """Return each device's anomaly `score`, rank (`place`), `top_signal` and per-signal rates.

    Each signal's baseline rate and overdispersion are estimated from the population. A rate above
    the baseline contributes its binomial deviance, corrected for overdispersion, so a few bad GPS
    fixes or a short winning streak score low and persistent behaviour scores high. The score is
    comparable to a z-score. Rank 1 is the most suspicious, and equal scores share a rank.
    """
    counts = materialize(
        _movement_signals(readings).unionByName(_result_signals(duels))
    )
    trials, baseline = col("trials"), col("usual")
    rate = try_divide("hits", trials)

    # Weight devices equally so that a high-volume device cannot dominate the baseline.
    mean = (F.sum(rate) + 0.5) / (count(rate) + 1)
    overdispersion = var_pop(rate) / (mean * (1 - mean)) - avg(
        try_divide(lit(1), trials)
    )
    signal_stats = counts.groupBy("signal").agg(
        mean.alias("usual"), greatest(overdispersion, lit(0.001)).alias("spread")
    )

    def relative_entropy(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    deviance = (
        2
        * trials
        * (relative_entropy(rate, baseline) + relative_entropy(1 - rate, 1 - baseline))
    )
    scaled_deviance = when(
        rate > baseline, deviance / (1 + (trials - 1) * col("spread"))
    ).otherwise(0.0)
    scored = materialize(
        counts.join(broadcast(signal_stats), "signal")
        .withColumn("surprise", greatest(scaled_deviance, lit(0.0)))
        .groupBy("device_id")
        .agg(
            sqrt(F.sum("surprise")).alias("score"),
            max_by("signal", nullif("surprise", lit(0.0))).alias("top_signal"),
            *(
                F.max(when(col("signal") == name, rate)).alias(f"{name}_share")
                for name in SIGNALS
            ),
        )
        .withColumn("standing", -floor(col("score") * _RANK_PRECISION))
    )
    ranks = distribution(scored, [], "standing", block=100).select(
        "standing", (col("running_total") - col("count") + 1).alias("place")
    )
    rate_cols = [f"{name}_share" for name in SIGNALS]
    return scored.join(materialize(ranks), "standing").select(
        "device_id", "place", "score", "top_signal", *rate_cols
    )


def _movement_signals(readings: DataFrame) -> DataFrame:
    steps_by_device = compute_steps(readings).groupBy("device_id")
    return _unpivot_signals(
        steps_by_device.agg(
            count("step_ms").alias("trials"),
            # Tolerate one bad GPS fix: any device can have one, and it causes two jumps (out and back).
            greatest(count_if(is_impossible_jump()) - 2, lit(0)).alias("jumps"),
            count_if((col("speed_mps") > SPRINT_MPS) & ~is_impossible_jump()).alias(
                "speeding"
            ),
            count_if(col("step_m") == 0).alias("frozen"),
            count_if(col("step_ms") < INTERVAL_TOLERANCE_MS).alias("off_beat"),
        )
    )


def _result_signals(duels: DataFrame) -> DataFrame:
    """Detect win trading from a lopsided record against one opponent. Beating many opponents only shows skill."""
    net_wins = F.sum(when(col("won"), 1).otherwise(-1))
    head_to_head = duels.groupBy("device_id", "opponent").agg(
        count("*").alias("bouts"), net_wins.alias("lead")
    )
    return _unpivot_signals(
        head_to_head.groupBy("device_id").agg(
            F.sum("bouts").alias("trials"),
            greatest(F.max("lead") - 1, lit(0)).alias("farmed"),
            greatest(-F.min("lead") - 1, lit(0)).alias("thrown"),
        )
    )


def _unpivot_signals(counts: DataFrame) -> DataFrame:
    return counts.unpivot(["device_id", "trials"], None, "signal", "hits")
