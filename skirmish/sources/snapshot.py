"""Read snapshots: exports of the game's data to a directory with one `<table>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from skirmish import schemas
from skirmish.sources.files import Location
from skirmish.sources.lake import Lake
from skirmish.sources.table import Table

SCHEMAS = {
    "position_readings": schemas.READINGS,
    "position_messages": schemas.MESSAGES,
    "bronze_positions": schemas.BRONZE_POSITIONS,
    "alerts": schemas.ALERTS,
    "combat_results": schemas.COMBATS,
    "archived_alerts": schemas.BRONZE_ALERTS,
    "archived_combats": schemas.BRONZE_COMBATS,
}


def bronze_tables(lake: Lake) -> dict[str, Table]:
    """Return the lake's bronze tables, keyed by snapshot table name."""
    return {
        "bronze_positions": lake.bronze_positions,
        "archived_alerts": lake.bronze_alerts,
        "archived_combats": lake.bronze_combats,
    }


def locate(spark: SparkSession, data_dir: str, table: str) -> Location:
    """Return the location of a snapshot table, which may be a file or a directory."""
    return Location(spark, data_dir) / f"{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        str(locate(spark, data_dir, table))
    )
