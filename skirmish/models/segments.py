"""Segment players into play styles by clustering their movement features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from skirmish.analytics.movement import compute_plausible_steps
from skirmish.scratch import store

NB_SEGMENTS = 4
MIN_STEPS = 10
STATIONARY_THRESHOLD_MPS = 0.5

_FEATURES = ("mean_speed_mps", "still_share")


def play_style_segments(readings: DataFrame) -> DataFrame:
    """Return each player's mean speed, fraction of stationary steps, and k-means `segment`.

    Both features are scaled to unit variance. Segments are numbered from the slowest to the fastest.
    """
    profiles = store(
        compute_plausible_steps(readings)
        .groupBy("device_id")
        .agg(
            count("speed_mps").alias("nb_steps"),
            (F.sum("step_m") / (F.sum("step_ms") / 1000)).alias("mean_speed_mps"),
            avg((col("speed_mps") < STATIONARY_THRESHOLD_MPS).cast("double")).alias(
                "still_share"
            ),
        )
        .filter(col("nb_steps") >= MIN_STEPS)
        .drop("nb_steps"),
        **{name: stddev_pop(name) for name in _FEATURES},
    )
    if not profiles.count:
        return profiles.rows.withColumn("segment", lit(0))
    scaled = [col(name) / (profiles.metrics[name] or 1.0) for name in _FEATURES]
    model = KMeans(k=NB_SEGMENTS, seed=0, tol=0.01).fit(
        profiles.rows.select(array_to_vector(array(*scaled)).alias("features"))
    )
    centroid_distances = [
        struct(
            sum(
                (value - float(coord)) ** 2
                for value, coord in zip(scaled, centroid, strict=True)
            ).alias("gap"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(
            sorted(map(tuple, model.clusterCenters()))
        )
    ]
    return profiles.rows.withColumn(
        "segment", array_min(array(*centroid_distances))["segment"]
    )
