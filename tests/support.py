"""Helpers for building small inputs and comparing results."""

import contextlib
import datetime as dt
import io
import itertools
import math
import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skirmish.catalog import with_shared_ctes
from skirmish.functions.geo import EARTH_RADIUS_M
from skirmish.sources.snapshot import SCHEMAS
from skirmish.sources.table import Table

EPOCH = dt.datetime(1970, 1, 1)
# Saturday, 6 January 2024, midnight UTC.
SATURDAY_MS = 1_704_499_200_000


def sample_dir(name: str) -> str:
    """Return the path of the named sample snapshot."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def epoch_ms_to_datetime(epoch_ms: float) -> dt.datetime:
    """Convert epoch milliseconds to a naive UTC datetime, matching the output of `collect_rows`."""
    return EPOCH + dt.timedelta(milliseconds=epoch_ms)


def make_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the given schema from tuples or dicts."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_snapshot(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a complete SQL statement against a snapshot in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, with_shared_ctes(sql))[1]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        repr(round(value, 5) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and allowing for floating-point rounding."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_data_files(folder: object) -> set[Path]:
    """Recursively list the data files in a local directory. File names are unique across writes."""
    return set(Path(str(folder)).rglob("part-*"))


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextlib.contextmanager
def crash_in(
    owner: object, method: str, *, after: bool = False, skip: int = 0
) -> Iterator[None]:
    """Allow `skip` calls to `method`, inject a crash before (or `after`) the next, and expect the block to fail."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def inject_crash(*args, **kwargs):
        if next(call_counter) < skip:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("crashed on purpose")

    with mock.patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="crashed on purpose"
    ):
        yield


@contextlib.contextmanager
def crash_halfway_through_a_commit(table: Table) -> Iterator[None]:
    """Simulate a partial commit: crash after the block's first table write, then delete one data file of `table`."""
    with crash_in(Table, "_write", after=True):
        yield
    min(list_data_files(table.location)).unlink()


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a small graph."""
    components: dict[object, set] = {}
    for a, b in edges:
        small, large = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            components |= dict.fromkeys(small, large)
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }


def great_circle_distance_m(
    lat1: float, lon1: float, lat2: float, lon2: float
) -> float:
    """Compute great-circle distance from chord length, as a reference independent of the library's formula."""
    chord = math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2))
    return 2 * EARTH_RADIUS_M * math.asin(min(chord / 2, 1.0))


def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat_rad = math.radians(latitude)
    lon_rad = math.radians(longitude)
    return (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )


def offset_coordinates(
    latitude: float, longitude: float, north_m: float, east_m: float
) -> tuple[float, float]:
    """Offset a point by a short distance, returning valid coordinates even across a pole or the antimeridian."""
    axes = (
        to_unit_vector(latitude, longitude),
        to_unit_vector(latitude + 90, longitude),
        to_unit_vector(0, longitude + 90),
    )
    x, y, z = (
        up * EARTH_RADIUS_M + north * north_m + east * east_m
        for up, north, east in zip(*axes, strict=True)
    )
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
