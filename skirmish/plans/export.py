"""Export a snapshot of production data for analysis and for testing jobs."""

from datetime import date

from skirmish.game.curation import to_readings
from skirmish.sources import snapshot
from skirmish.sources.database import TABLES, Database
from skirmish.sources.lake import Lake
from skirmish.sources.table import empty_frame


def export_snapshot(
    lake: Lake,
    database: Database | None,
    data_dir: str,
    since: date = date.min,
    before: date = date.max,
) -> None:
    """Write a range of bronze ingest dates and the operational tables to a new snapshot directory.

    Readings are decoded from bronze. The topic is not read, so its table is empty, as are the
    operational tables if `database` is None. An existing snapshot is never overwritten.
    """
    tables = {
        name: table.read(table.dates(since, before))
        for name, table in snapshot.bronze_tables(lake).items()
    }
    tables["position_readings"] = to_readings(tables["bronze_positions"])
    if database:
        tables |= {name: database.read(name) for name in TABLES}
    for name, schema in snapshot.SCHEMAS.items():
        df = tables.get(name, empty_frame(lake.spark, schema))
        df.write.parquet(str(snapshot.locate(lake.spark, data_dir, name)))
