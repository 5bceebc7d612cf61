"""A write-ahead journal that stages a table's new rows while its old files are replaced.

A directory cannot be overwritten atomically, and rows derived from it could not be recomputed if the
job failed mid-write. They are therefore staged here first and committed with a marker file.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skirmish.sources.files import Location


@dataclass(frozen=True)
class Rewrite:
    """Replacement `rows`, staged in `folder`, for specific `partitions` or a whole table."""

    folder: Location
    rows: DataFrame
    partitions: frozenset[str]


@dataclass(frozen=True)
class Journal:
    """The write-ahead journal of one table. It holds at most one pending rewrite."""

    location: Location
    schema: StructType

    def commit(self, df: DataFrame, partitions: Collection[str]) -> Rewrite:
        """Stage `df` in a new directory, then atomically mark it as the pending rewrite."""
        entry = {"name": uuid.uuid4().hex, "partitions": sorted(partitions)}
        df.select(*self.schema.names).write.parquet(str(self.location / entry["name"]))
        self._marker.write_text(json.dumps(entry))
        return self._open(**entry)

    def pending(self) -> Rewrite | None:
        """Return the rewrite that was committed but not yet fully applied to the table, if any."""
        marker = self._marker
        entry = json.loads(marker.read_text()) if marker.exists() else None
        return self._open(**entry) if entry else None

    def settle(self) -> None:
        """Mark the pending rewrite as applied by clearing the marker."""
        self._marker.write_text(json.dumps(None))

    @property
    def _marker(self) -> Location:
        return self.location / "pending.json"

    def _open(self, name: str, partitions: Collection[str]) -> Rewrite:
        folder = self.location / name
        return Rewrite(
            folder,
            folder.spark.read.schema(self.schema).parquet(str(folder)),
            frozenset(partitions),
        )
