"""Helpers for loading corpus tables and assigning documents to holdout folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skirmish.sources.snapshot import locate


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(str(locate(spark, data_dir, table)))


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of a row's `doc_id` as a string, modulo `of`, equals `fold`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
