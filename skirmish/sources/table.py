"""Avro and Parquet tables with a declared schema and restart-safe write operations."""

import dataclasses
import logging
import secrets
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    nullif,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from skirmish import schemas
from skirmish.functions import ColumnOrName
from skirmish.scratch import MaterializedTable, store
from skirmish.session import setting
from skirmish.sources.files import Location
from skirmish.sources.journal import Journal, Rewrite

log = logging.getLogger(__name__)

PARQUET = "parquet"
# Spark ships this format, but registers the short name only with the optional spark-avro module.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Values that are not valid directory names go to this partition, with the original value stored in a data column.
_FALLBACK_PARTITION = "_other_"
_FULL_TEXT_COLUMN = "partition_text"
# Escaping can triple a partition value's length, and file systems limit names to 255 bytes.
_MAX_LABEL_BYTES = 80

SPARE_FILES = 32
_SMALL_FILE_BYTES = 4 * 2**20


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer can prune from query plans."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def partition_list(column: ColumnOrName) -> Column:
    """Aggregate the distinct values of a partition column into the array of strings that `Table` expects."""
    return collect_set(column).cast("array<string>")


@dataclasses.dataclass(frozen=True)
class Table:
    """A lake table. It supports one writer at a time, and every write returns its row count.

    A *partition* here is the string value of the first partition column: a date or a bucket
    number. Partition lists stay small regardless of table size. A second partition column may hold
    arbitrary strings.
    """

    location: Location
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = PARQUET

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def exists(self) -> bool:
        return self.location.exists() or self._journal.pending() is not None

    def partitions(self, only: Collection[str] | None = None) -> dict[str, Location]:
        """Map existing partitions to their directories, optionally restricted to those in `only`."""
        partition_dirs = self.location.glob(self._folder_pattern(only))
        return {
            partition_dir.name.partition("=")[2]: partition_dir
            for partition_dir in partition_dirs
        }

    def dates(self, start_date: date, end_date: date) -> list[str]:
        """List the existing date partitions from `start_date` (inclusive) to `end_date` (exclusive)."""
        return [
            day
            for day in self.partitions()
            if start_date <= date.fromisoformat(day) < end_date
        ]

    def file_count(self, only: Collection[str] | None = None) -> int:
        """Count the data files in all partitions, or in those in `only`."""
        subdir_pattern = "/*=*" * (len(self.partition_by) - 1)
        return self.location.count(
            f"{self._folder_pattern(only)}{subdir_pattern}/part-*"
        )

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, which must exist, or the partitions in `only`, skipping missing ones.

        With `only`, files in other partitions are not listed. Partitions affected by an interrupted
        rewrite are read from the journal, so the result is always complete.
        """
        pending = self._journal.pending()
        if pending is None:
            return self._scan(only)
        if not self.partition_by:
            return pending.rows
        unaffected_df = self._scan(set(self.partitions(only)) - pending.partitions)
        return unaffected_df.unionByName(
            pending.rows if only is None else pending.rows.filter(self.is_in(only))
        )

    def read_or_empty(self) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.exists() else empty_frame(self.spark, self.schema)

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self._label.isin(*partitions)

    def stage(self, df: DataFrame, **metrics: Column) -> MaterializedTable:
        """Materialize `df`, recording the affected partitions of this table in the `partitions` metric."""
        return store(df, partitions=partition_list(self.partition_by[0]), **metrics)

    def append(self, df: DataFrame) -> int:
        """Append rows to the table."""
        self.recover()
        return self._write(df, "append")

    def append_once(self, df: DataFrame, marker_file: Location) -> int:
        """Append rows idempotently: retries with the same `marker_file` do not write them again.

        Rows are written directly to the table, using whichever output committer suits its storage. The marker
        stores the prefix of the output files, so a retry appends only rows missing from those files. This is
        the only write that may run concurrently with another, provided that one rewrites different partitions.
        """
        if self.partition_by and self._journal.pending():
            staged = self.stage(df)
            df = staged.rows
            self.recover(only=staged.metrics["partitions"])
        else:
            self.recover(only=() if self.partition_by else None)
        if marker_file.exists():
            prefix = marker_file.read_text()
            if written_files := self.location.glob(
                "*=*/" * len(self.partition_by) + f"{prefix}-*"
            ):
                df = df.select(*self.schema.names).exceptAll(
                    self._load(written_files, self._text_partition)
                )
        else:
            marker_file.write_text(prefix := f"part-{secrets.token_hex(8)}")
        return self._write(df, "append", file_prefix=prefix)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table. `df` must be recomputable without reading this table."""
        self.recover()
        return self._write(df, "overwrite")

    def replace_partitions(self, df: DataFrame) -> int:
        """Like `replace`, but dynamically overwrite only the partition directories that `df` has rows for."""
        self.recover()
        return self._write(df, "overwrite", "dynamic")

    def rewrite(self, df: DataFrame, partitions: Collection[str] = ()) -> int:
        """Overwrite `partitions`, or an unpartitioned table, with rows derived from the table itself.

        If the job is interrupted, readers see either the old rows or the new ones, and the next write
        completes the rewrite.
        """
        self.recover()
        committed = self._journal.commit(df, partitions)
        row_count = self._publish(committed)
        committed.folder.remove()
        return row_count

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> int:
        """Insert or replace rows by `keys`, rewriting only the affected partitions.

        A given key must always map to the same partition.
        """
        self.recover()
        staged = self.stage(changes_df.select(*self.schema.names))
        affected_partitions = staged.metrics["partitions"]
        if self.partitions(affected_partitions):
            target = self.read(affected_partitions)
            source = staged.lookup
            unchanged_df = target.join(
                source,
                [target[key].eqNullSafe(source[key]) for key in keys],
                "left_anti",
            )
            self.rewrite(unchanged_df.unionByName(staged.rows), affected_partitions)
        elif affected_partitions:
            self.append(staged.rows)
        return staged.count

    def merge_small_files(self, partitions: Collection[str]) -> None:
        """Compact any of the given partitions that have too many files for their size.

        The file count threshold grows with partition size, which bounds write amplification for a job
        that calls this after each append.
        """
        fragmented_partitions = [
            partition
            for partition, partition_dir in self.partitions(partitions).items()
            if (excess_files := self.file_count([partition]) - SPARE_FILES) > 0
            and excess_files
            > partition_dir.nbytes() // _SMALL_FILE_BYTES
            + 4 * partition_dir.count("*=*")
        ]
        if fragmented_partitions:
            self.recover()
            self.rewrite(self.read(fragmented_partitions), fragmented_partitions)

    def recover(self, only: Collection[str] | None = None) -> None:
        """Complete an interrupted rewrite, unless all its partitions are outside `only`. Runs before every write."""
        if (self.location / "_spark_metadata").exists():
            raise ValueError(
                f"{self.location} belongs to a streaming file sink, which would hide new files"
            )
        pending = self._journal.pending()
        if pending and (only is None or pending.partitions.intersection(only)):
            log.warning("finishing an interrupted rewrite of %s", self.location)
            self._publish(pending)

    @property
    def _label(self) -> Column:
        return col(self.partition_by[0]).cast("string")

    @property
    def _journal(self) -> Journal:
        return Journal(
            self.location.parent / "_journal" / self.location.name, self.schema
        )

    @property
    def _text_partition(self) -> str | None:
        return next(
            (
                name
                for name in self.partition_by
                if self.schema[name].dataType == schemas.TEXT
            ),
            None,
        )

    def _folder_pattern(self, only: Collection[str] | None) -> str:
        """Build a partition directory glob. A single partition uses its exact name to avoid listing the others."""
        values = ["*"] if only is None else list(only)
        return f"{self.partition_by[0]}=" + (
            values[0] if len(values) == 1 else "{" + ",".join(values) + "}"
        )

    def _scan(self, only: Collection[str] | None) -> DataFrame:
        paths = [self.location] if only is None else self.partitions(only).values()
        if not paths:
            return empty_frame(self.spark, self.schema)
        text_col = self._text_partition
        has_fallback = text_col and self.location.count(
            f"{self._folder_pattern(only)}/{text_col}={_FALLBACK_PARTITION}"
        )
        return self._load(paths, text_col if has_fallback else None)

    def _load(self, paths: Collection[Location], text_col: str | None) -> DataFrame:
        """Read the given files or directories, restoring original `text_col` values in the fallback partition."""
        reader = self.spark.read.format(self.file_format).option(
            "basePath", str(self.location)
        )
        read_schema = (
            schemas.schema(self.schema, **{_FULL_TEXT_COLUMN: schemas.TEXT})
            if text_col
            else self.schema
        )
        df = reader.schema(read_schema).load([str(path) for path in paths])
        if text_col:
            # Read the few fallback rows in a separate union branch so partition pruning still applies to the rest.
            is_fallback = col(text_col).eqNullSafe(_FALLBACK_PARTITION)
            df = df.filter(~is_fallback).union(
                df.filter(is_fallback).withColumn(text_col, col(_FULL_TEXT_COLUMN))
            )
        return df.select(*self.schema.names)

    def _filed(self, df: DataFrame) -> DataFrame:
        """Convert `df` to the storage schema, mapping string partition values to valid directory names."""
        df = df.select(*self.schema.names)
        text_col = self._text_partition
        if text_col is None:
            return df
        value = col(text_col)
        # The directory names reserved by Spark and Hadoop all end in an underscore.
        is_invalid = (
            (octet_length(value) > _MAX_LABEL_BYTES)
            | value.endswith("_")
            | value.contains("\0")
        )
        partition_value = when(is_invalid, _FALLBACK_PARTITION).otherwise(
            nullif(value, lit(""))
        )
        return df.withColumns(
            {_FULL_TEXT_COLUMN: when(is_invalid, value), text_col: partition_value}
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        file_prefix: str = "part",
    ) -> int:
        """Write few, evenly sized files by rebalancing, which splits skewed partitions and coalesces small ones."""
        df = self._filed(df)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        observation = Observation()
        writer = (
            df.observe(observation, count("*").alias("rows"))
            .write.format(self.file_format)
            .mode(mode)
        )
        writer = writer.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", overwrite_mode
        )
        # Hadoop commits every finished task of an attempt, so never reuse the attempt ID of a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer = writer.option("mapreduce.output.basename", file_prefix)
        # File open overhead dominates small writes, so keep their directories spread across several tasks.
        with setting(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "16KB",
        ):
            writer.save(str(self.location))
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s", row_count, self.location)
        return row_count

    def _publish(self, rewrite: Rewrite) -> int:
        prefix = f"part-{secrets.token_hex(8)}"
        row_count = self._write(rewrite.rows, "overwrite", "dynamic", prefix)
        if self.partition_by:
            # Dynamic overwrite skips directories with no remaining rows, so any without a new file are stale.
            # Overwrite each such partition again as a standalone table.
            partition_field = self.schema[self.partition_by[0]]
            for partition in self.partitions(rewrite.partitions):
                subtable = self._as_table(partition)
                new_files = subtable.location.glob(
                    "*=*/" * len(subtable.partition_by) + f"{prefix}-*"
                )
                overwritten_dirs = {file.parent.name for file in new_files}
                if (len(subtable.partitions()) if subtable.partition_by else 1) > len(
                    overwritten_dirs
                ):
                    # Compare in the column's own type so Parquet predicate pushdown skips the rest of the journal.
                    in_partition = col(partition_field.name) == lit(partition).try_cast(
                        partition_field.dataType
                    )
                    subtable._write(rewrite.rows.filter(in_partition), "overwrite")
        self._journal.settle()
        return row_count

    def _as_table(self, partition: str) -> "Table":
        partition_col, *subpartition_cols = self.partition_by
        schema = StructType(
            [field for field in self.schema if field.name != partition_col]
        )
        return Table(
            self.location / f"{partition_col}={partition}",
            schema,
            tuple(subpartition_cols),
            self.file_format,
        )
