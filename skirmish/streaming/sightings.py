"""Deduplication for streams with an unbounded number of duplicates per row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_watermark(
    df: DataFrame, event_time_col: str, watermark_delay: str
) -> DataFrame:
    """Drop duplicate rows, keeping each in state until its event time is `watermark_delay` behind the latest.

    In a streaming query, Spark shuffles all duplicates of a row to one task before dropping any.
    To limit skew, each task first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema)
        .withWatermark(event_time_col, watermark_delay)
        .dropDuplicates()
    )
