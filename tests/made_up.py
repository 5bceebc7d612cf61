"""Test data factories. All IDs, factions and corrupted payloads in this module are synthetic."""

import json
import math
import random
from collections.abc import Iterable

from tests.support import SATURDAY_MS, offset_coordinates, epoch_ms_to_datetime

DAY_MS = 86_400_000
TOWN_SQUARE = (48.8566, 2.3522)
TOWNS = (TOWN_SQUARE, (-16.5, 180.0), (90.0, 0.0), (0.0, 0.0))

# The fourth and fifth IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_DEVICE_IDS = (
    "",
    "band-001 ",
    "BAND-001",
    "～",
    "\U0001f600" * 64,
    "x" * 65,
    "it's",
    "7",
)
FACTIONS = ("red", "blue", "sea green")
EDGE_CASE_FACTIONS = (
    "",
    "Red",
    "red ",
    'a/b="c"',
    "é" * 32,
    "__HIVE_DEFAULT_PARTITION__",
    "007",
    "50%",
    "tab\there",
)
OVERLONG_FACTIONS = ("y" * 33, "ü" * 300)
EDGE_CASE_COORDINATES = (
    (math.nan, 2.0),
    (91.0, 181.0),
    (89.0, 1.0),
    (None, 2.0),
    (1.0, math.inf),
    (0.0, 0.0),
)
# The regular reporting interval, plus boundary values for every gap threshold the jobs use.
GAPS_MS = (15_000,) * 12 + (
    1,
    9_999,
    10_000,
    15_001,
    20_000,
    22_500,
    59_999,
    60_000,
    60_001,
    300_000,
    300_001,
)
DELAYS_MS = (400.5,) * 16 + (
    0,
    15_000,
    600_000,
    600_001,
    -600_000,
    -600_001,
    2 * DAY_MS,
)
MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "not json",
    "null",
    "17",
    "{}",
    '{"ts":1,"deviceId":"a"',
    '[{"ts":1,"deviceId":"a"}]',
    '{"ts":"1","deviceId":"a"}',
    '{"ts":1.5,"deviceId":"a"}',
    '{"ts":99999999999999999999,"deviceId":"a"}',
    '{"ts":1,"deviceid":"a"}',
    '{"ts":2,"deviceId":7,"faction":12}',
    '{\n "ts": 3, "deviceId": "a", "extra": {"cells": [1, 2]}, "list": [], "on": true}',
    '{"ts":4,"deviceId":"a","latitude":"no fix","faction":"red"}',
    '{"ts":5,"deviceId":"a","latitude":"NaN","longitude":"2.5"}',
    '{"latitude":{"deg":1},"longitude":[2],"ts":6,"deviceId":"a","faction":"red"}',
)


def make_reading(
    device_id: str | None, faction: str | None = "red", at_ms: int = 0, **changes
) -> dict:
    """Build a reading at `TOWN_SQUARE` whose event time and arrival time are both `SATURDAY_MS + at_ms`."""
    return {
        "ts": SATURDAY_MS + at_ms,
        "device_id": device_id,
        "latitude": TOWN_SQUARE[0],
        "longitude": TOWN_SQUARE[1],
        "faction": faction,
        "status": "ACTIVE",
        "received_at": epoch_ms_to_datetime(SATURDAY_MS + at_ms),
    } | changes


def _make_stored_row(row_id: int, at_ms: int) -> dict:
    created_at = epoch_ms_to_datetime(SATURDAY_MS + at_ms)
    return {
        "id": row_id,
        "ts": SATURDAY_MS + at_ms,
        "device_a": "a",
        "device_b": "b",
        "latitude": TOWN_SQUARE[0],
        "longitude": TOWN_SQUARE[1],
        "created_at": created_at,
        "ingest_date": created_at.date(),
    }


def alert(row_id: int, at_ms: int = 0, **changes) -> dict:
    """Build an alert row for devices `a` (red) and `b` (blue)."""
    return (
        _make_stored_row(row_id, at_ms)
        | {"faction_a": "red", "faction_b": "blue", "distance_m": 12.5}
        | changes
    )


def make_combat_result(row_id: int, at_ms: int = 0, **changes) -> dict:
    """Build a combat result row with red as the winner and blue as the loser."""
    return (
        _make_stored_row(row_id, at_ms)
        | {"winner_faction": "red", "loser_faction": "blue"}
        | changes
    )


def to_json_payload(row: dict) -> str:
    """Serialize a reading as a JSON message payload."""
    fields = {
        "deviceId" if name == "device_id" else name: row[name]
        for name in row
        if name != "received_at"
    }
    for name in ("latitude", "longitude"):
        if fields[name] is not None and not math.isfinite(fields[name]):
            fields[name] = None
    return json.dumps(fields, ensure_ascii=False)


def messages(readings: Iterable[dict], first_offset: int = 0) -> list[dict]:
    """Convert each reading to a message row for the topic or the bronze table."""
    return [
        {
            "msg_key": row["device_id"],
            "msg_value": to_json_payload(row),
            "topic": "positions",
            "msg_partition": offset % 2,
            "msg_offset": offset // 2,
            "kafka_ts": row["received_at"],
            "ingest_date": row["received_at"].date(),
        }
        for offset, row in enumerate(readings, first_offset)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables for a small game with midnight rollovers, edge-case locations and faulty devices."""
    rng = random.Random(seed)
    devices = [f"band-{number:03d}" for number in (0, 1, 2, 3, 4, 5, 999, 1000)] + list(
        EDGE_CASE_DEVICE_IDS
    )
    readings = sorted(
        _generate_edge_case_readings(rng, devices), key=lambda row: row["received_at"]
    )

    records = [record for record in messages(readings) if rng.random() > 0.02]
    for index, payload in zip(
        range(5, len(records), 23), MALFORMED_PAYLOADS * 10, strict=False
    ):
        records[index] |= {"msg_value": payload, "msg_key": rng.choice([None, ""])}
    records[-1]["msg_offset"] += 2**40
    ingested = records[: len(records) // 2]

    alerts, combats = _generate_edge_case_encounters(
        rng, [device for device in devices if len(device) <= 64]
    )
    tables = {
        "position_readings": readings,
        "bronze_positions": ingested + rng.sample(ingested, 30),
        "position_messages": records[len(ingested) :]
        + _generate_resent_readings(rng, readings[: len(ingested)], readings[-1]),
    }
    for live, archive, rows in (
        ("alerts", "archived_alerts", alerts),
        ("combat_results", "archived_combats", combats),
    ):
        archived = rows[: len(rows) * 3 // 4]
        tables |= {
            live: rows[len(archived) - 10 :],
            archive: archived + rng.sample(archived, 20),
        }
    tables["alerts"].append(alerts[0] | {"id": -3})
    tables["combat_results"].append(
        combats[0] | {"id": -3, "winner_faction": "latecomer"}
    )
    return tables


def _generate_edge_case_readings(
    rng: random.Random, devices: list[str]
) -> Iterable[dict]:
    def make_fault_overrides() -> list[dict]:
        return [
            {rng.choice(["ts", "device_id", "faction", "status"]): None},
            {"faction": rng.choice(EDGE_CASE_FACTIONS + OVERLONG_FACTIONS)},
            dict(
                zip(
                    ("latitude", "longitude"),
                    rng.choice(EDGE_CASE_COORDINATES),
                    strict=True,
                )
            ),
        ]

    for day in (0, 1, 2, 9, 17, 24):
        for index, device in enumerate(devices):
            if rng.random() < 0.25:
                continue
            at_ms = day * DAY_MS - 90_000 + rng.choice([0, 1, 7_000])
            status = "ACTIVE"
            clock_skew_ms = rng.choice(
                [0] * 20 + [-SATURDAY_MS - day * DAY_MS, 14 * 365 * DAY_MS]
            )
            for _ in range(14):
                at_ms += rng.choice(GAPS_MS)
                status = rng.choice(
                    [status] * 8
                    + ["ACTIVE", "LOW_BATTERY", "LOW_BATTERY", "low_battery"]
                )
                position = offset_coordinates(
                    *TOWNS[index % 4], rng.uniform(-40, 40), rng.uniform(-40, 40)
                )
                latitude, longitude = TOWNS[1] if index in (1, 5) else position
                row = make_reading(
                    device,
                    FACTIONS[index % 3],
                    at_ms + clock_skew_ms,
                    latitude=latitude,
                    longitude=longitude,
                    status=status,
                    received_at=epoch_ms_to_datetime(
                        SATURDAY_MS + at_ms + rng.choice(DELAYS_MS)
                    ),
                )
                yield row | rng.choice([{}] * 12 + make_fault_overrides())
                if rng.random() < 0.15:
                    yield row | rng.choice([{}, *make_fault_overrides()])
    yield from (
        make_reading(device, faction, ts=None)
        for device, faction in zip("ab", FACTIONS, strict=False)
    )


def _generate_resent_readings(
    rng: random.Random, readings: list[dict], last_reading: dict
) -> list[dict]:
    """Resend a sample of readings at the last reading's arrival time, some with a different faction."""
    resent = [
        row
        | {
            "received_at": last_reading["received_at"],
            "faction": rng.choice([row["faction"], None, "amber"]),
        }
        for row in rng.sample(readings, 60)
    ]
    return messages(resent, first_offset=1_000_000)


def _generate_edge_case_encounters(
    rng: random.Random, devices: list[str]
) -> tuple[list[dict], list[dict]]:
    alerts, combats = [], []
    for day in (-SATURDAY_MS // DAY_MS, 0, 1, 2, 9, 14 * 365, 17, 24):
        for _ in range(12):
            at_ms = day * DAY_MS - 90_000
            town = rng.choice(TOWNS)
            pair = dict(
                zip(("device_a", "device_b"), rng.choices(devices, k=2), strict=True)
            )
            factions = rng.choices(FACTIONS * 8 + EDGE_CASE_FACTIONS, k=2)
            for _ in range(rng.randint(1, 12)):
                at_ms += rng.choice((0, 0, *GAPS_MS))
                position = offset_coordinates(*town, rng.gauss(0, 70), rng.gauss(0, 70))
                latitude, longitude = rng.choice(
                    [position] * 30 + [(math.nan, 2.0), (91.0, 181.0)]
                )
                shared = pair | {"latitude": latitude, "longitude": longitude}
                created_ms = SATURDAY_MS + max(at_ms, -DAY_MS) + rng.choice(DELAYS_MS)
                if rng.random() < 0.95:
                    distance_m = rng.choice(
                        [rng.uniform(0, 50)] * 10 + [0.5, 12.5, math.nan]
                    )
                    details = {
                        "faction_a": factions[0],
                        "faction_b": factions[1],
                        "distance_m": distance_m,
                    }
                    alerts.append(
                        alert(
                            2 * len(alerts) + 1,
                            at_ms,
                            **shared,
                            **details,
                            created_at=epoch_ms_to_datetime(created_ms),
                        )
                    )
                if rng.random() < 0.9:
                    details = dict(
                        zip(
                            ("winner_faction", "loser_faction"),
                            rng.sample(factions, 2),
                            strict=True,
                        )
                    )
                    resolved_at = epoch_ms_to_datetime(
                        created_ms
                        + rng.choice([0, 9_000, 9_000, 300_000, 300_000.001, -0.001])
                    )
                    combats.append(
                        make_combat_result(
                            3 * len(combats) + 1,
                            at_ms,
                            **shared,
                            **details,
                            created_at=resolved_at,
                        )
                    )
    return alerts, combats
