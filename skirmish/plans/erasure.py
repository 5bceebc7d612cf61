"""Erase the positions and combats of dormant players from the bronze, silver and gold layers."""

import json
import logging
from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    lit,
    posexplode_outer,
    split,
    unix_micros,
    when,
)

from skirmish.functions.payload import parse_position
from skirmish.game.curation import READING_KEY, curate_readings, decode_positions
from skirmish.plans.gold import build_marts
from skirmish.scratch import MaterializedTable, store
from skirmish.session import run_in_parallel
from skirmish.sources.files import Location
from skirmish.sources.lake import Lake
from skirmish.sources.table import Table, partition_list

log = logging.getLogger(__name__)

DORMANCY = timedelta(hours=168)

_DEVICE_REF_COLUMNS = ("path", "date", "names", "at_us")


def erase_dormant_players(
    lake: Lake,
    dormancy: timedelta = DORMANCY,
    feed: Location | None = None,
    inventory: MaterializedTable | None = None,
) -> int:
    """Erase every row that references a dormant device and return the number of devices erased.

    A device is dormant if all bronze rows referencing it arrived more than `dormancy` before the latest
    bronze row. Only affected partitions are rewritten. Erasing a combat can make the opponent look dormant
    too, so the device list is checkpointed first and an interrupted run resumes with the same list.
    Callers may pass an existing `inventory` if it was built after the last write to the lake.
    """
    inventory = inventory or build_device_inventory(lake)
    checkpoint_file = lake.checkpoint("erasure") / "unfinished.json"
    if not (checkpoint_file.exists() and json.loads(checkpoint_file.read_text())):
        lake.devices_to_erase.replace(_find_dormant_devices(inventory, dormancy))
        checkpoint_file.write_text(json.dumps(True))
    devices = store(lake.devices_to_erase.read())
    if devices.count:
        messages = lake.bronze_positions
        readings = lake.silver_positions
        combat_tables = (
            lake.bronze_alerts,
            lake.bronze_combats,
            lake.silver_alerts,
            lake.silver_combats,
        )
        affected_partitions = _find_affected_partitions(
            devices, inventory, (messages, readings, *combat_tables)
        )
        _erase_silver_positions(
            lake,
            devices,
            affected_partitions[_path(readings)],
            affected_partitions["relayed"],
        )
        jobs = {
            _path(table): partial(
                _erase_from_table,
                table,
                _combatant_id_columns(),
                devices,
                affected_partitions[_path(table)],
            )
            for table in combat_tables
        }
        jobs["messages"] = partial(
            _erase_from_table,
            messages,
            _sender_id_columns(),
            devices,
            affected_partitions[_path(messages)],
        )
        run_in_parallel(lake.spark, **jobs)
        if lake.silver_positions.exists():
            build_marts(lake, feed)
    checkpoint_file.write_text(json.dumps(False))
    lake.devices_to_erase.replace(devices.rows.limit(0))
    log.info("erased %d dormant devices", devices.count)
    return devices.count


def build_device_inventory(lake: Lake) -> MaterializedTable:
    """Build an inventory of the devices referenced in each bronze and silver partition, scanning each table once.

    The result has one row per `date` and `device_id`, including nulls. `at_us` is the device's latest arrival
    time, available only from bronze. `relays` is true if its ID was the message key for another device's reading.
    Each table has a column, named after its path, that counts the rows whose first device reference is this
    device. The column is null if the table's partition does not reference the device at all.
    """
    null_timestamp = lit(None).cast("timestamp")
    sources = (
        (lake.bronze_positions, _sender_id_columns(), col("kafka_ts")),
        (lake.bronze_alerts, _combatant_id_columns(), col("created_at")),
        (lake.bronze_combats, _combatant_id_columns(), col("created_at")),
        (lake.silver_positions, [col("device_id")], null_timestamp),
        (lake.silver_alerts, _combatant_id_columns(), null_timestamp),
        (lake.silver_combats, _combatant_id_columns(), null_timestamp),
    )
    messages_df, *other_dfs = (_read_with_device_refs(*source) for source in sources)
    device_ref_dfs = [
        _with_relayed_flag(messages_df),
        *(
            df.select(*_DEVICE_REF_COLUMNS, lit(False).alias("relayed"))
            for df in other_dfs
        ),
    ]
    exploded_df = reduce(DataFrame.union, device_ref_dfs).select(
        "*", posexplode_outer("names").alias("position", "device_id")
    )
    paths = [_path(table) for table, *_ in sources]
    is_first = col("position") == 0
    inventory_df = exploded_df.groupBy("date", "device_id").agg(
        F.max("at_us").alias("at_us"),
        bool_or(is_first & col("relayed")).alias("relays"),
        *(
            F.sum(when(col("path") == path, is_first.cast("int"))).alias(path)
            for path in paths
        ),
    )
    return store(inventory_df, newest_us=F.max("at_us"))


def partition_sizes(inventory: MaterializedTable) -> DataFrame:
    """Return the row count (`nb_rows`) per `zone`, `lake_table` and `date` at the time the inventory was built."""
    counts_df = inventory.rows.drop("device_id", "at_us", "relays").unpivot(
        "date", None, "path", "nb_rows"
    )
    sizes_df = (
        counts_df.dropna(subset="nb_rows")
        .groupBy("path", "date")
        .agg(F.sum("nb_rows").alias("nb_rows"))
    )
    path_parts = split("path", "/")
    return sizes_df.select(
        path_parts[0].alias("zone"),
        path_parts[1].alias("lake_table"),
        "date",
        "nb_rows",
    )


def _path(table: Table) -> str:
    return f"{table.location.parent.name}/{table.location.name}"


def _sender_id_columns() -> list[Column]:
    return [col("msg_key"), parse_position("msg_value")["deviceId"]]


def _combatant_id_columns() -> list[Column]:
    return [col("device_a"), col("device_b")]


def _read_with_device_refs(
    table: Table, names: Sequence[Column], arrival_ts: Column
) -> DataFrame:
    """Read the table and add its `path`, partition value (`date`), device IDs (`names`) and arrival time (`at_us`)."""
    return table.read_or_empty().withColumns(
        {
            "path": lit(_path(table)),
            "date": col(table.partition_by[0]),
            "names": array(*names),
            "at_us": unix_micros(arrival_ts),
        }
    )


def _with_relayed_flag(messages_df: DataFrame) -> DataFrame:
    """Flag messages as `relayed` when the device ID that silver would decode differs from the message key.

    Only payloads whose device ID is null or differs from the key are fully decoded. For a malformed payload,
    a full decode may be the only way to recover the device ID.
    """
    msg_key = col("names")[0]
    payload_device_id = col("names")[1]
    to_decode_df = messages_df.withColumn(
        "msg_value",
        when(
            payload_device_id.isNull() | (payload_device_id != msg_key),
            col("msg_value"),
        ),
    )
    return decode_positions(to_decode_df, *_DEVICE_REF_COLUMNS).select(
        *_DEVICE_REF_COLUMNS, (col("device_id") != msg_key).alias("relayed")
    )


def _find_dormant_devices(
    inventory: MaterializedTable, dormancy: timedelta
) -> DataFrame:
    last_seen_df = inventory.rows.groupBy("device_id").agg(
        F.max("at_us").alias("at_us")
    )
    idle_us = lit(inventory.metrics["newest_us"]) - col("at_us")
    return last_seen_df.filter(idle_us > dormancy // timedelta(microseconds=1)).dropna()


def _find_affected_partitions(
    devices: MaterializedTable, inventory: MaterializedTable, tables: Sequence[Table]
) -> Row:
    """Return the partitions that reference any of `devices`, keyed by table path.

    The extra `relayed` field lists the partitions in which any of them relayed another device's reading.
    """
    conditions = {path: col(path).isNotNull() for path in map(_path, tables)} | {
        "relayed": col("relays")
    }
    agg_exprs = [
        partition_list(when(condition, col("date"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        inventory.rows.join(devices.lookup, "device_id", "left_semi")
        .agg(*agg_exprs)
        .first()
    )


def _with_erased_flag(
    df: DataFrame, names: Sequence[Column], devices: MaterializedTable
) -> DataFrame:
    """Add an `erased` flag that is true when any device ID column in `names` matches one of `devices`."""
    flagged_df = df.withColumn("erased", lit(False))
    for id_column in names:
        joined_df = flagged_df.withColumn("_name", id_column).join(
            devices.lookup.select(
                col("device_id").alias("_name"), lit(True).alias("_listed")
            ),
            "_name",
            "left",
        )
        flagged_df = joined_df.select(
            *df.columns, (col("erased") | col("_listed").isNotNull()).alias("erased")
        )
    return flagged_df


def _erase_from_table(
    table: Table,
    names: Sequence[Column],
    devices: MaterializedTable,
    touched: Sequence[str],
) -> None:
    table.recover()
    if touched:
        table.rewrite(
            _with_erased_flag(table.read(touched), names, devices).filter(
                ~col("erased")
            ),
            touched,
        )


def _list_partitions(df: DataFrame, table: Table) -> list[str]:
    return df.agg(partition_list(table.partition_by[0])).first()[0]


def _erase_silver_positions(
    lake: Lake,
    devices: MaterializedTable,
    touched: Sequence[str],
    relay_dates: Sequence[str],
) -> None:
    """Erase the devices' own readings from silver, along with other devices' readings relayed under their keys.

    A relayed reading is replaced by the best duplicate that will remain in bronze, so this must run before
    bronze is erased. `touched` lists the partitions containing the devices' own readings, and `relay_dates`
    lists the arrival dates of the relayed readings.
    """
    bronze = lake.bronze_positions
    silver = lake.silver_positions
    join_keys = list(READING_KEY)
    if not relay_dates:
        _erase_from_table(silver, [col("device_id")], devices, touched)
        return

    def read_flagged_bronze(dates: Sequence[str] | None = None) -> DataFrame:
        return _with_erased_flag(
            decode_positions(bronze.read(dates), "msg_key"), [col("msg_key")], devices
        )

    silver.recover()
    relayed_df = read_flagged_bronze(relay_dates).filter(
        col("erased") & (col("msg_key") != col("device_id"))
    )
    relayed_keys = store(
        relayed_df.select(*join_keys)
        .distinct()
        .join(devices.lookup, "device_id", "left_anti")
    )
    replacements_df = silver.read_or_empty().limit(0)
    if relayed_keys.count:
        existing_readings = store(
            silver.read_or_empty()
            .join(relayed_keys.lookup, join_keys, "left_semi")
            .select(*silver.schema.names)
        )
        replacements_df = store(
            curate_readings(
                read_flagged_bronze()
                .filter(~col("erased"))
                .join(existing_readings.lookup, join_keys, "left_semi")
            )
        ).rows
        touched = sorted(
            {
                *touched,
                *_list_partitions(
                    existing_readings.rows.exceptAll(replacements_df), silver
                ),
            }
        )
    if touched:
        other_devices_df = silver.read(touched).join(
            devices.lookup, "device_id", "left_anti"
        )
        retained_df = other_devices_df.join(relayed_keys.lookup, join_keys, "left_anti")
        silver.rewrite(
            retained_df.unionByName(replacements_df.filter(silver.is_in(touched))),
            touched,
        )
