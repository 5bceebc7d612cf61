"""Deterministic deduplication, sorting and top-k ranking. Tie-breaking never depends on input order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from skirmish.functions import ColumnOrName


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ascending `order_by` (nulls first, NaN last)."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by `key` ascending, with nulls first."""
    return df.orderBy(key)


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by `measure` descending, breaking ties by `key` ascending."""
    return df.orderBy(desc(measure), key)


def with_rank(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a global 1-based rank as `place`. Use only on inputs of bounded size, such as reports."""
    return df.withColumn("place", row_number().over(Window.orderBy(*order_by)))
