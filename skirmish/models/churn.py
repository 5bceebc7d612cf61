"""Churn prediction: which players will be inactive for the coming week."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, log, when

from skirmish.models.holdout import WEEK_DAYS, Holdout, arrival_day
from skirmish.scratch import materialize

# Two synthetic training examples act as a prior: a retained frequent player and a long-idle player who churns.
_PRIOR_COLUMNS = "days_idle, days_known, days_active, nb_readings, churned"
_PRIOR_PLAYERS = "(1, 14, 10, 500, false), (14, 14, 1, 50, true)"


def predict_player_churn(readings: DataFrame) -> DataFrame:
    """Return `days_idle`, the `churned` label and `p_churn` for each player seen before the test week.

    A logistic regression is trained on a snapshot from one week earlier, whose labels are known by the start
    of the test week. Regularization and the prior keep it stable with little or no training data.
    """
    activity = materialize(
        readings.groupBy("device_id", arrival_day().alias("day")).count()
    )
    test_day = Holdout.of(activity, "day").test_day
    prior = readings.sparkSession.sql(
        f"VALUES {_PRIOR_PLAYERS} AS prior({_PRIOR_COLUMNS})"
    )
    examples = materialize(
        _players_as_of(activity, test_day - WEEK_DAYS)
        .drop("device_id")
        .unionByName(prior)
    )
    training = examples.select(
        col("churned").cast("double").alias("label"),
        array_to_vector(array(*_feature_columns())).alias("features"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns(), strict=True)
    )
    probability = 1 / (1 + exp(-(model.intercept + sum(terms))))
    return _players_as_of(activity, test_day).select(
        "device_id", "days_idle", "churned", probability.alias("p_churn")
    )


def _players_as_of(activity: DataFrame, day: int) -> DataFrame:
    """Return each player's features as of the start of `day`, and their churn label for the following week."""
    past_day = when(col("day") < day, col("day"))
    return (
        activity.filter(col("device_id").isNotNull() & (col("day") < day + WEEK_DAYS))
        .groupBy("device_id")
        .agg(
            (day - F.max(past_day)).cast("int").alias("days_idle"),
            (day - F.min(past_day)).alias("days_known"),
            count(past_day).alias("days_active"),
            F.sum(when(col("day") < day, col("count"))).alias("nb_readings"),
            (F.max("day") < day).alias("churned"),
        )
        .filter(col("days_active") > 0)
    )


def _feature_columns() -> list[Column]:
    frequency = col("days_active") / (col("days_known") + WEEK_DAYS)
    missed_visits = frequency * col("days_idle")
    return [
        log("days_idle"),
        log(frequency),
        missed_visits,
        log("days_active"),
        log("nb_readings"),
    ]
