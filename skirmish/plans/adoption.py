"""Import raw historical data from a lake written by other tools."""

import dataclasses

from skirmish import schemas
from skirmish.sources.files import Location
from skirmish.sources.lake import Lake


def import_bronze(source: Location, lake: Lake) -> dict[str, int]:
    """Append the Avro tables `positions`, `alerts` and `combats` under `source` to bronze; return their row counts.

    `positions` must exist and use Kafka's column names. The source is never modified. A rerun appends
    duplicate rows, which silver ignores and compaction removes.
    """
    topic_dump = dataclasses.replace(
        lake.bronze_positions, location=source / "positions", schema=schemas.TOPIC_DUMP
    )
    row_counts = {
        "positions": lake.bronze_positions.append(
            topic_dump.read().toDF(*schemas.BRONZE_POSITIONS.names)
        )
    }
    for table in (lake.bronze_alerts, lake.bronze_combats):
        source_table = dataclasses.replace(table, location=source / table.location.name)
        if source_table.exists():
            row_counts[table.location.name] = table.append(source_table.read())
    return row_counts
