"""Intermediate tables materialized on the cluster's shared storage.

Reused results and the steps of iterative jobs are written under `spark.checkpoint.dir`. This
protects them from executor loss, truncates lineage and gives the optimizer accurate size
statistics. Only directories created by this module are ever deleted.
"""

import contextvars
import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from skirmish.session import is_local
from skirmish.sources.files import Location

BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16

_scope: contextvars.ContextVar[list[Location] | None] = contextvars.ContextVar(
    "scratch", default=None
)


def _shared_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = (
        Location(spark, _shared_root(spark)) / f"skirmish-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    scoped_folders = _scope.get()
    if scoped_folders is None:
        folder.remove_on_exit()
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[Location] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    nbytes: float
    metrics: dict[str, Any]
    folder: Location

    @property
    def is_small(self) -> bool:
        return self.nbytes <= BROADCAST_LIMIT_BYTES

    @property
    def lookup(self) -> DataFrame:
        """The rows for the right side of a join, with a broadcast hint if they fit the broadcast limit."""
        return broadcast(self.rows) if self.is_small else self.rows

    def release(self) -> None:
        """Delete the table's files. Call only after all downstream results have been written."""
        self.folder.remove()


def store(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write `rows` to scratch storage, collecting the row count, size and aggregate `metrics` in the same pass."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    observation = Observation()
    metric_exprs = {
        "_count": F.count("*"),
        "_nbytes": F.sum(_row_bytes(rows.schema)),
        **metrics,
    }
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    observed_df.write.mode("append").parquet(str(folder))
    stats = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder))
    return MaterializedTable(
        materialized_df, stats.pop("_count"), stats.pop("_nbytes") or 0.0, stats, folder
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back to avoid recomputation."""
    return store(rows).rows


def _row_bytes(schema: StructType) -> Column:
    """Return an upper bound on a row's in-memory size. Arrays and maps are treated as unbounded."""
    leaf_types = dict(_leaf_fields(schema))
    if not all(isinstance(dtype, AtomicType) for dtype in leaf_types.values()):
        return lit(math.inf)
    var_length_paths = [
        path
        for path, dtype in leaf_types.items()
        if isinstance(dtype, StringType | BinaryType)
    ]
    length_terms = "".join(
        f" + coalesce(octet_length({path}), 0)" for path in var_length_paths
    )
    return F.expr(f"{_BYTES_PER_FIELD * len(leaf_types)}D{length_terms}")


def _leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _leaf_fields(field.dataType, f"{path}.")
        else:
            yield path, field.dataType
