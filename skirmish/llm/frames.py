"""Spark utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from skirmish.llm.arrays import slice_by_size
from skirmish.scratch import MaterializedTable, store
from skirmish.session import setting

SLICE_BYTES = 2 * 2**20
ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Fields = list[pa.Array | np.ndarray | list]


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about `slice_bytes` bytes to bound task memory. Individual texts are never split."""
    for part in slice_by_size(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, slice_bytes
    ):
        yield part
        release_arrow_memory()


def release_arrow_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()


def use_small_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few slices to reduce executor memory. Results are unaffected."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 * SLICE_BYTES)


def map_texts(
    map_fn: Callable[[Iterator[pa.Array]], Iterator[Fields]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each row's text to a `schema_ddl` struct. `map_fn` runs once per task and yields one result per slice."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map_fn(
            texts[part]
            for texts in batches
            for part in iter_text_slices(texts, slice_bytes)
        ):
            typed_columns = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_type, strict=True)
            ]
            yield pa.StructArray.from_arrays(typed_columns, fields=list(arrow_type))
        release_arrow_memory()

    return arrow_udf(map_batches, schema)(sanitize_text())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` to `df` as columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def settle(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize an intermediate result to shared storage and clean up its upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return store(df, **metrics)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`. Texts are shuffled only if `excluded_docs` is large."""
    ids = settle(excluded_docs.select("doc_id")).lookup
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
