"""Replay snapshot tables through a streaming job in arrival order, for backfills and test runs."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_millis
from pyspark.sql.streaming import StreamingQuery

from skirmish.scratch import scratch_folder
from skirmish.session import setting
from skirmish.sources import snapshot
from skirmish.sources.files import Location

BATCH_COUNT_CONFIG_KEY = "spark.skirmish.replay.deliveries"

# Compressed input bytes per core in one batch. Jobs that hold rows in a state store use small batches,
# because state is only evicted between batches.
LARGE_BATCH_BYTES = 128 * 2**20
SMALL_BATCH_BYTES = 8 * 2**20

_ARRIVAL_COLUMNS = {
    "position_messages": "kafka_ts",
    "position_readings": "received_at",
    "alerts": "created_at",
    "combat_results": "created_at",
}
_BYTES_PER_PARTITION = 16 * 2**20
# Small row groups let all cores read a batch in parallel, even if a single task wrote it.
_ROW_GROUP_BYTES = 2 * 2**20


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start: Callable[..., StreamingQuery],
    min_batches: int = 1,
    bytes_per_core: int | None = LARGE_BATCH_BYTES,
) -> StreamingQuery:
    """Call `start` with one stream per snapshot table until all input is consumed; return the last query.

    A large snapshot is split into batches by arrival time, and the job is restarted between them.
    `min_batches` or `spark.skirmish.replay.deliveries` can request more batches than the input size
    requires. Pass `bytes_per_core=None` to disable splitting if the result depends on batch boundaries.
    """
    cores = spark.sparkContext.defaultParallelism
    nbytes = sum(snapshot.locate(spark, data_dir, table).nbytes() for table in tables)
    requested_batches = max(
        int(spark.conf.get(BATCH_COUNT_CONFIG_KEY, "1")), min_batches
    )
    num_batches = (
        1
        if bytes_per_core is None
        else max(math.ceil(nbytes / (cores * bytes_per_core)), requested_batches)
    )
    # Streaming queries cannot coalesce shuffle partitions at runtime, so derive the count from the batch size.
    num_partitions = max(cores, nbytes // (num_batches * _BYTES_PER_PARTITION))

    def run_query(paths: dict[str, str]) -> StreamingQuery:
        streams = [
            spark.readStream.schema(snapshot.SCHEMAS[table]).parquet(paths[table])
            for table in tables
        ]
        with setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
            query = start(*streams)
        query.awaitTermination()
        return query

    def load_with_arrival_time(table: str) -> DataFrame:
        return snapshot.load(spark, data_dir, table).withColumn(
            "arrival", unix_millis(_ARRIVAL_COLUMNS[table])
        )

    boundaries = (
        _compute_batch_boundaries(load_with_arrival_time(tables[0]), num_batches)
        if num_batches > 1
        else []
    )
    if not boundaries:
        # A glob pattern lets the file source stream either a single file or a directory.
        return run_query({table: f"{data_dir}/{{{table}}}.parquet" for table in tables})

    staging_dir = scratch_folder(spark, "replay")
    input_dirs = {table: staging_dir / "inbox" / table for table in tables}
    for table, input_dir in input_dirs.items():
        _write_batches(load_with_arrival_time(table), boundaries, staging_dir / table)
        input_dir.make_folder()
    for batch_index in range(len(boundaries) + 1):
        for table, input_dir in input_dirs.items():
            for file in (staging_dir / table).glob(f"delivery={batch_index}/part-*"):
                file.move_to(input_dir / f"{batch_index}-{file.name}")
        query = run_query(
            {table: str(input_dir) for table, input_dir in input_dirs.items()}
        )
    return query


def _compute_batch_boundaries(df: DataFrame, num_batches: int) -> list[int]:
    """Return the arrival times that split `df` into batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return sorted(set(df.agg(percentile_approx("arrival", quantiles)).first()[0] or []))


def _write_batches(
    df: DataFrame, boundaries: Sequence[int], output_dir: Location
) -> None:
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="arrival",
        outputCol="delivery",
    )
    batched_df = (
        bucketizer.transform(df)
        .withColumn("delivery", col("delivery").cast("int"))
        .drop("arrival")
    )
    batched_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        str(output_dir), partitionBy="delivery"
    )
