"""Compact the small files that streaming writes to bronze into fewer, larger files."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Observation
from pyspark.sql import functions as F

from skirmish.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionStats:
    """File and row counts of the selected partitions before and after compaction."""

    files_before: int = 0
    rows_before: int = 0
    files_after: int = 0
    rows_after: int = 0


def compact(
    bronze: Table, since: date = date.min, before: date = date.max
) -> CompactionStats:
    """Compact and deduplicate the date partitions from `since` (inclusive) to `before` (exclusive).

    Set `before` to exclude partitions that the ingest job is still writing to. The table remains
    complete and readable if the job is interrupted at any point.
    """
    bronze.recover()
    partitions = bronze.dates(since, before)
    files_before = bronze.file_count(partitions)
    if not files_before:
        return CompactionStats()
    df = bronze.read(partitions)
    observation = Observation()
    deduped_df = (
        df.groupBy(*df.columns)
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    rows_after = bronze.rewrite(deduped_df, partitions)
    stats = CompactionStats(
        files_before, observation.get["rows"], bronze.file_count(partitions), rows_after
    )
    log.info("compacted %d days of %s: %s", len(partitions), bronze.location, stats)
    return stats
