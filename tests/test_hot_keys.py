"""Data skew tests: work for a hot key must still be distributed across many tasks."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, spark_partition_id
from skirmish.operators.throttle import throttle
from skirmish.scratch import store
from skirmish.session import setting
from skirmish.streaming.sightings import deduplicate_within_watermark
from skirmish.streaming.unanswered import unanswered_alerts
from tests.support import collect_rows

ROW_COUNT = 200_000


@pytest.fixture
def one_key(spark) -> Iterator[DataFrame]:
    """Yield a single-key DataFrame, with AQE coalescing disabled so small partitions are not merged."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield spark.range(ROW_COUNT).selectExpr(
            "if(id < 0, 'other', 'hot') AS key", "id * 5000 AS ts", "id % 2 AS value"
        )


def test_stream_duplicates_are_dropped_before_state_store(spark, tmp_path):
    duplicates_df = spark.range(ROW_COUNT).selectExpr(
        "'stuck' AS key", "string(NULL) AS note", "timestamp_seconds(1) AS at"
    )
    duplicates_df.write.parquet(f"{tmp_path}/copies")
    stream_df = spark.readStream.schema(duplicates_df.schema).parquet(
        f"{tmp_path}/copies"
    )
    writer = (
        deduplicate_within_watermark(stream_df, "at", "1 minute")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    [state_metrics] = query.recentProgress[0]["stateOperators"]
    assert (
        state_metrics["numRowsUpdated"] == 1
        and state_metrics["customMetrics"]["numDroppedDuplicateRows"]
        < ROW_COUNT / 1_000
    )


def test_throttle_bounds_array_size_for_continuously_active_key(one_key, monkeypatch):
    max_array_sizes = []

    def store_with_size_metric(df: DataFrame, **metrics):
        stored = store(df, largest=F.max(size("hops")), **metrics)
        max_array_sizes.append(stored.metrics["largest"])
        return stored

    monkeypatch.setattr("skirmish.operators.throttle.store", store_with_size_metric)
    totals_df = (
        throttle(one_key, ["key"], 62_000)
        .groupBy(col("ts") % 65_000)
        .agg(F.sum(col("nb_suppressed") + 1))
    )
    assert (
        collect_rows(totals_df) == [(0, ROW_COUNT)] and max(max_array_sizes) < 16 * 15
    )


def test_unanswered_alerts_distributes_hot_key_across_partitions(one_key):
    duplicates_df = one_key.selectExpr(
        "ts AS id",
        "0L AS ts",
        "key AS device_a",
        "key AS device_b",
        "timestamp_micros(ts div 10) AS created_at",
    )
    unanswered_df = unanswered_alerts(
        duplicates_df.repartition(8),
        duplicates_df.filter(col("id") < 5000 * ROW_COUNT // 2),
    )
    partition_sizes = [
        count
        for _, count in collect_rows(
            unanswered_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == ROW_COUNT // 2 and max(partition_sizes) < ROW_COUNT / 8
    )
