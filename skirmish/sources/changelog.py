"""A keyed merge-on-read table for incremental streaming updates."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from skirmish import schemas
from skirmish.operators.ranking import top_per_group
from skirmish.sources.files import Location
from skirmish.sources.table import Table, empty_frame

SLOTS = 32
WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class ChangeLog:
    """A `base` table plus a log of the rows changed by recent micro-batches.

    The first batch initializes the base table, and later batches write to a ring buffer of slots. Changes
    are upserted into the base table once they reach its size, or before their slots are reused.
    If the base table has a `withdrawn` column, a row where it is true is a tombstone that deletes its key.
    """

    base: Table
    key: tuple[str, ...]

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, considering only batch ids below `before` if given."""
        df = (
            empty_frame(self.base.spark, self.base.schema)
            if before == 0
            else self.base.read_or_empty()
        )
        if batch_ids := [
            batch_id
            for batch_id in self._unmerged()
            if before is None or batch_id < before
        ]:
            changes = self._latest(batch_ids)
            df = df.join(changes, list(self.key), "left_anti").unionByName(changes)
        return (
            df.filter(~col(WITHDRAWN)).drop(WITHDRAWN)
            if WITHDRAWN in df.columns
            else df
        )

    def record(self, batch_id: int, changes: DataFrame) -> int:
        """Write a batch's `changes`, one row per key. Their lineage must no longer depend on this table."""
        batch_sizes = {
            prior_id: size
            for prior_id, size in self._unmerged().items()
            if prior_id < batch_id
        }
        base_bytes = self.base.location.nbytes() if self.base.location.exists() else 0
        if batch_sizes and (
            batch_id - min(batch_sizes) >= SLOTS
            or sum(batch_sizes.values()) >= base_bytes
        ):
            self.base.upsert(self._latest(list(batch_sizes)), self.key)
            batch_sizes = {}
            self._index.write_text(json.dumps(batch_sizes))
        if batch_id == 0:
            return self.base.replace(changes)
        rows_written = self._slot(batch_id).replace(
            changes.withColumn("batch", lit(batch_id).cast("long"))
        )
        self._index.write_text(
            json.dumps(batch_sizes | {batch_id: self._slot(batch_id).location.nbytes()})
        )
        return rows_written

    @property
    def _index(self) -> Location:
        return (
            self.base.location.parent
            / "_changes"
            / self.base.location.name
            / "unmerged.json"
        )

    def _unmerged(self) -> dict[int, int]:
        """Return the size in bytes of each unmerged batch, keyed by batch id."""
        index = json.loads(self._index.read_text()) if self._index.exists() else {}
        return {int(batch_id): size for batch_id, size in index.items()}

    def _slot(self, batch_id: int) -> Table:
        return Table(
            self._index.parent / (batch_id % SLOTS),
            schemas.schema(self.base.schema, batch=schemas.LONG),
        )

    def _latest(self, batch_ids: list[int]) -> DataFrame:
        slots = [self._slot(batch_id) for batch_id in batch_ids]
        df = self.base.spark.read.schema(slots[0].schema).parquet(
            *(str(slot.location) for slot in slots)
        )
        return top_per_group(df, self.key, [desc("batch")], 1).select(
            *self.base.schema.names
        )
