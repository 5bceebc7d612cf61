"""The operational database: PostgreSQL in production, embedded Derby for development and tests.

Executors read and write rows through Spark's JDBC source. The driver only issues a few set-based
statements, which make appends and purges transactional.
"""

import hashlib
import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructField

from skirmish import schemas
from skirmish.rules import MAX_DEVICE_LENGTH, MAX_FACTION_LENGTH
from skirmish.sources.files import java_class
from skirmish.sources.table import empty_frame

log = logging.getLogger(__name__)

ALERTS = "alerts"
COMBAT_RESULTS = "combat_results"
TABLES = {ALERTS: schemas.ALERTS, COMBAT_RESULTS: schemas.COMBATS}

_PROGRESS_TABLE = "job_progress"
_ROWS_PER_ROUND_TRIP = 5_000
_MIN_IDS_PER_TASK = 10_000
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class _Dialect:
    jdbc_class: str
    double_type: str
    units_per_character: int
    stores_nul: bool


_DIALECTS = {
    "postgresql": _Dialect(
        "org.postgresql.Driver", "DOUBLE PRECISION", 1, stores_nul=False
    ),
    # Derby doubles cannot hold NaN, so they are stored as text. Its VARCHAR lengths count UTF-16 code units.
    "derby": _Dialect(
        "org.apache.derby.iapi.jdbc.AutoloadedDriver", "VARCHAR(32)", 2, stores_nul=True
    ),
}


class Transaction:
    """A JDBC transaction whose statements commit atomically."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as statement:
            return statement.executeLargeUpdate(sql)

    def number(self, sql: str) -> int | None:
        """Run a scalar query and return its integer result, or None for NULL or an empty result set."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            value = result_set.getString(1) if result_set.next() else None
        return None if value is None else int(value)

    def table_names(self) -> set[str]:
        """Return the lowercase names of the tables in the current schema."""
        result_set = self._connection.getMetaData().getTables(
            None, self._connection.getSchema(), "%", None
        )
        names = set()
        with closing(result_set):
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
        return names

    def undo(self) -> None:
        """Roll back the statements executed so far."""
        self._connection.rollback()


@dataclass(frozen=True)
class Database:
    """Client for the `alerts` and `combat_results` tables and each job's cursor position.

    `options` are JDBC properties such as `user` and `password`. `connections` limits the number of
    concurrent connections per read or write.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    table_prefix: str = ""

    @property
    def stores_nul(self) -> bool:
        """Whether text columns can store the NUL character."""
        return self._dialect.stores_nul

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        properties = java_class(self.spark, "java.util.Properties")()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        jdbc_driver = java_class(self.spark, self._dialect.jdbc_class)()
        with closing(jdbc_driver.connect(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def create_tables(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        definitions = {
            _PROGRESS_TABLE: "job CHAR(64) PRIMARY KEY, reached BIGINT NOT NULL"
        }
        for table, schema in TABLES.items():
            data_columns = [
                column for column in schema if column.name not in ("id", "created_at")
            ]
            definitions[table] = (
                f"id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, {self._declare(data_columns)}, "
                "created_at TIMESTAMP NOT NULL DEFAULT CURRENT_TIMESTAMP"
            )
        with self.transaction() as transaction:
            existing_tables = transaction.table_names()
            for table, columns_ddl in definitions.items():
                if self._name(table) not in existing_tables:
                    transaction.execute(
                        f"CREATE TABLE {self._name(table)} ({columns_ddl})"
                    )

    def read(
        self, table: str, above: int | None = None, up_to: int | None = None
    ) -> DataFrame:
        """Read the rows with `above < id <= up_to` in parallel, partitioned by id range.

        The upper bound is fixed at call time, so rows inserted later are excluded from the result.
        """
        schema = TABLES[table]
        with self.transaction() as transaction:
            min_id = transaction.number(f"SELECT MIN(id) FROM {self._name(table)}")
            max_id = transaction.number(f"SELECT MAX(id) FROM {self._name(table)}")
        if min_id is None or max_id is None:
            return empty_frame(self.spark, schema)
        min_id = min_id if above is None else max(min_id, above + 1)
        max_id = max_id if up_to is None else min(max_id, up_to)
        if min_id > max_id:
            return empty_frame(self.spark, schema)
        num_partitions = min(
            self.connections, math.ceil((max_id - min_id + 1) / _MIN_IDS_PER_TASK)
        )
        df = self.spark.read.jdbc(
            self.url,
            self._name(table),
            "id",
            min_id,
            max_id,
            num_partitions,
            properties=self._properties,
        )
        typed_columns = [
            col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        ]
        return df.filter(col("id").between(min_id, max_id)).select(*typed_columns)

    def last_id(self, table: str) -> int | None:
        """Return the maximum id in a table, or None if it is empty."""
        with self.transaction() as transaction:
            return transaction.number(f"SELECT MAX(id) FROM {self._name(table)}")

    def restore(self, df: DataFrame, table: str) -> None:
        """Load exported rows, preserving `id` and `created_at`, and restart the id sequence after the maximum id."""
        self._insert(df.select(*TABLES[table].names), self._name(table))
        with self.transaction() as transaction:
            max_id = transaction.number(f"SELECT MAX(id) FROM {self._name(table)}") or 0
            next_id = min(max(max_id, 0) + 1, 2**63 - 1)
            transaction.execute(
                f"ALTER TABLE {self._name(table)} ALTER COLUMN id RESTART WITH {next_id}"
            )

    def position(self, job: str) -> int | None:
        """Return the last committed position of `job`, or None if it has none."""
        with self.transaction() as transaction:
            return transaction.number(
                f"SELECT reached FROM {self._name(_PROGRESS_TABLE)} WHERE job = {_job_key_literal(job)}"
            )

    def register(self, job: str, position: int) -> None:
        """Store the initial position of a new job."""
        with self.transaction() as transaction:
            self._advance(transaction, job, None, position)

    def advance(self, job: str, previous: int, position: int) -> None:
        """Compare-and-set a job's position. Raises if a concurrent run has already changed it."""
        with self.transaction() as transaction:
            self._advance(transaction, job, previous, position)

    def append_once(
        self,
        df: DataFrame,
        table: str,
        job: str,
        previous: int | None,
        position: int,
        order_by: Sequence[str] = (),
    ) -> int:
        """Append `df` and advance `job` from `previous` to `position` in one transaction.

        The database generates `created_at` and assigns ids in `order_by` order; the sort columns need not
        exist in the target table. Readers see all of the rows or none. If a concurrent run has already
        advanced the job, nothing is written and the call raises.
        """
        columns = ", ".join(
            name
            for name in df.columns
            if name in TABLES[table].names or name not in order_by
        )
        order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
        with self._staged(df) as staging_table, self.transaction() as transaction:
            self._advance(transaction, job, previous, position)
            return transaction.execute(
                f"INSERT INTO {self._name(table)} ({columns}) SELECT {columns} FROM {staging_table}{order_clause}"
            )

    def purge(self, table: str, archived_df: DataFrame) -> int:
        """Delete exactly the rows in `archived_df`, previously read from the table, and return the count.

        Tries a single range delete first. If it matches extra rows, because a slow writer committed
        a lower id after the read, it is rolled back and the rows are deleted by id.
        """
        expected_count, max_id = archived_df.agg(count("*"), F.max("id")).first()
        if not expected_count:
            return 0
        with self.transaction() as transaction:
            if (
                transaction.execute(
                    f"DELETE FROM {self._name(table)} WHERE id <= {max_id:d}"
                )
                == expected_count
            ):
                return expected_count
            transaction.undo()
        with self._staged(
            archived_df.select("id")
        ) as staging_table, self.transaction() as transaction:
            return transaction.execute(
                f"DELETE FROM {self._name(table)} WHERE id IN (SELECT id FROM {staging_table})"
            )

    def truncate(self, table: str) -> None:
        """Truncate a table. The id sequence is not reset, so stored cursors stay valid."""
        with self.transaction() as transaction:
            transaction.execute(f"TRUNCATE TABLE {self._name(table)}")

    def _advance(
        self, transaction: Transaction, job: str, previous: int | None, position: int
    ) -> None:
        table_name = self._name(_PROGRESS_TABLE)
        if previous is None:
            transaction.execute(
                f"INSERT INTO {table_name} VALUES ({_job_key_literal(job)}, {position:d})"
            )
        elif not transaction.execute(
            f"UPDATE {table_name} SET reached = {position:d} WHERE job = {_job_key_literal(job)} AND reached = {previous:d}"
        ):
            raise RuntimeError(
                f"another run of {job} has moved on from position {previous}"
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load an exact copy of `df` into a staging table, yield its name and drop it on exit.

        If an executor is lost just after a task commits, the task is retried and inserts duplicates.
        A row count check detects this, and the table is then truncated and reloaded.
        """
        staging_table = self._name(f"staging_{uuid.uuid4().hex[:16]}")
        with self.transaction() as transaction:
            transaction.execute(
                f"CREATE TABLE {staging_table} ({self._declare(df.schema.fields)})"
            )
        try:
            for _ in range(_STAGING_ATTEMPTS):
                expected_count = self._insert(df, staging_table)
                with self.transaction() as transaction:
                    if (
                        transaction.number(f"SELECT COUNT(*) FROM {staging_table}")
                        == expected_count
                    ):
                        break
                    log.warning(
                        "a retried task wrote rows twice; filling %s again",
                        staging_table,
                    )
                    transaction.execute(f"TRUNCATE TABLE {staging_table}")
            else:
                raise RuntimeError(
                    f"could not stage an exact copy in {_STAGING_ATTEMPTS} attempts"
                )
            yield staging_table
        finally:
            with self.transaction() as transaction:
                transaction.execute(f"DROP TABLE {staging_table}")

    def _insert(self, df: DataFrame, table_name: str) -> int:
        observation = Observation()
        observed_df = df.coalesce(self.connections).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.jdbc(self.url, table_name, "append", self._properties)
        return observation.get["rows"]

    def _declare(self, columns: list[StructField]) -> str:
        def to_sql_type(column: StructField) -> str:
            if column.dataType == schemas.TEXT:
                max_length = (
                    MAX_DEVICE_LENGTH
                    if column.name.startswith("device")
                    else MAX_FACTION_LENGTH
                )
                return f"VARCHAR({max_length * self._dialect.units_per_character})"
            return {schemas.LONG: "BIGINT", schemas.DOUBLE: self._dialect.double_type}[
                column.dataType
            ]

        return ", ".join(
            f"{column.name} {to_sql_type(column)} NOT NULL" for column in columns
        )

    def _name(self, table: str) -> str:
        return self.table_prefix + table

    @property
    def _dialect(self) -> _Dialect:
        for subprotocol, dialect in _DIALECTS.items():
            if self.url.startswith(f"jdbc:{subprotocol}:"):
                return dialect
        raise ValueError(f"the database URL must name one of: {', '.join(_DIALECTS)}")

    @property
    def _properties(self) -> dict[str, str]:
        batch_size = str(_ROWS_PER_ROUND_TRIP)
        return {
            "driver": self._dialect.jdbc_class,
            "fetchsize": batch_size,
            "batchsize": batch_size,
            **self.options,
        }


def feed_job_name(table: str) -> str:
    """Return the job name under which the lake feed stores its cursor for `table`."""
    return f"feed-{table}"


def _job_key_literal(job: str) -> str:
    """Hash a job name into a fixed-width SQL literal that needs no escaping."""
    return f"'{hashlib.sha256(job.encode()).hexdigest()}'"
