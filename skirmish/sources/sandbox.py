"""A temporary lake and database for running a job against a snapshot without touching production."""

import os
import uuid
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from skirmish.scratch import scratch_folder
from skirmish.session import run_in_parallel, is_local
from skirmish.sources.database import TABLES, Database
from skirmish.sources.files import java_class
from skirmish.sources.lake import Lake
from skirmish.sources.snapshot import bronze_tables, load

DATABASE_SETTING = "spark.skirmish.sandbox.database"

# Derby latches the page that it appends to, so more writers only add contention.
_EMBEDDED_CONNECTIONS = 2
# Derby's defaults suit single-row transactions. Tune it for bulk loads and disable its error log file.
_EMBEDDED_TUNING = {
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "256",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.indexStats.auto": "false",
    "derby.language.sequence.preallocator": "100000",
    "derby.stream.error.file": os.devnull,
}


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch space."""
    return Lake(spark, scratch_folder(spark, "lake"))


def scratch_database(spark: SparkSession) -> Database:
    """Return a database with newly created, empty operational tables.

    The tables are created with a unique prefix at the JDBC URL in `spark.skirmish.sandbox.database`.
    If that is unset, an embedded database is used. This requires a local session, because
    other processes cannot access an embedded database.
    """
    if url := spark.conf.get(DATABASE_SETTING, None):
        database = Database(
            spark, url, table_prefix=f"sandbox_{uuid.uuid4().hex[:12]}_"
        )
    else:
        database = _embedded_database(spark)
    database.create_tables()
    return database


def _embedded_database(spark: SparkSession) -> Database:
    """Return an embedded Derby database, stored in scratch space if that is a local disk, else in memory."""
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_SETTING} to a JDBC URL that every executor can reach"
        )
    for name, value in _EMBEDDED_TUNING.items():
        java_class(spark, "java.lang.System").setProperty(name, value)
    scratch_dir = scratch_folder(spark, "database")
    db_path = scratch_dir.local_path() or f"memory:{scratch_dir.name}"
    return Database(
        spark,
        f"jdbc:derby:{db_path}/game;create=true",
        connections=_EMBEDDED_CONNECTIONS,
    )


class Sandbox:
    """A scratch lake and database into which snapshot tables are restored unchanged."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.lake = scratch_lake(spark)

    @cached_property
    def database(self) -> Database:
        return scratch_database(self.spark)

    def load(self, table: str) -> DataFrame:
        """Read a table from the snapshot."""
        return load(self.spark, self.data_dir, table)

    def restore(self, *tables: str) -> None:
        """Restore each snapshot table to its original store: the database or the bronze layer."""
        bronze = bronze_tables(self.lake)
        jobs = {}
        for table in tables:
            write = (
                partial(self.database.restore, table=table)
                if table in TABLES
                else bronze[table].append
            )
            jobs[table] = partial(write, self.load(table))
        run_in_parallel(self.spark, **jobs)
