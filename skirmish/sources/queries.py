"""Storage checks that round-trip snapshot tables through each source and sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish import schemas
from skirmish.game import curation, marts
from skirmish.scratch import materialize
from skirmish.sources.database import ALERTS, COMBAT_RESULTS
from skirmish.sources.sandbox import Sandbox


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze positions from their partitioned Avro files."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore("bronze_positions")
    return sandbox.lake.bronze_positions.read()


def read_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive row counts for a lake that has alerts but no combats table yet."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore("archived_alerts")
    tables = (sandbox.lake.bronze_alerts, sandbox.lake.bronze_combats)
    return marts.row_counts(
        {table.location.name: table.read_or_empty() for table in tables}
    )


def append_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the operational combat results to the existing archive and return bronze combats."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore("archived_combats")
    sandbox.lake.bronze_combats.append(
        curation.with_archive_date(sandbox.load("combat_results"))
    )
    return sandbox.lake.bronze_combats.read()


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated readings to Parquet partitioned by date and faction, and read them back."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.lake.silver_positions.replace(
        curation.curate_readings(sandbox.load("position_readings"))
    )
    return sandbox.lake.silver_positions.read()


def read_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated operational alerts to silver and read them back, with dates from the partition paths."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.lake.silver_alerts.replace(
        curation.curate_alerts(curation.with_archive_date(sandbox.load("alerts")))
    )
    return sandbox.lake.silver_alerts.read()


def write_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold combat history table from the operational results and read it back."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.lake.combat_history.replace(
        marts.combat_history(curation.curate_combats(sandbox.load("combat_results")))
    )
    return sandbox.lake.combat_history.read()


def read_jdbc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a materialized copy of the database's combat results."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore("combat_results")
    return materialize(sandbox.database.read(COMBAT_RESULTS))


def read_jdbc_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally read the database alerts with an ID above the highest archived ID."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore("alerts")
    return sandbox.database.read(
        ALERTS, above=sandbox.load("archived_alerts").agg(F.max("id")).first()[0]
    )


def append_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append alerts in one transaction and read them back without the database-generated columns."""
    sandbox = Sandbox(spark, data_dir)
    insert_columns = schemas.NEW_ALERTS.names
    sandbox.database.append_once(
        sandbox.load("alerts").select(*insert_columns), ALERTS, "import", None, 0
    )
    return sandbox.database.read(ALERTS).select(*insert_columns)


def purge_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge already archived alerts from the database and return the remaining alerts."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore("alerts")
    archived_df = materialize(
        sandbox.database.read(ALERTS).join(
            sandbox.load("archived_alerts"), "id", "left_semi"
        )
    )
    sandbox.database.purge(ALERTS, archived_df)
    return sandbox.database.read(ALERTS)
