"""Explicit schemas for all tables. Schemas are never inferred on read.

`ts` is always device time in epoch milliseconds; timestamps are instants; dates are UTC dates.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Topic
PAYLOAD = schema(
    ts=LONG, deviceId=TEXT, latitude=DOUBLE, longitude=DOUBLE, faction=TEXT, status=TEXT
)
_BROKER_FIELDS = schema(
    topic=TEXT, msg_partition=INT, msg_offset=LONG, kafka_ts=TIMESTAMP
)
MESSAGES = schema(schema(msg_key=BINARY, msg_value=BINARY), _BROKER_FIELDS)
READINGS = schema(
    ts=LONG,
    device_id=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    faction=TEXT,
    status=TEXT,
    received_at=TIMESTAMP,
)

# Operational database. It generates `id` and `created_at` on insert.
_ENCOUNTER = schema(ts=LONG, device_a=TEXT, device_b=TEXT)
NEW_ALERTS = schema(
    _ENCOUNTER,
    faction_a=TEXT,
    faction_b=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    distance_m=DOUBLE,
)
NEW_COMBATS = schema(
    _ENCOUNTER,
    winner_faction=TEXT,
    loser_faction=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
ALERTS = schema(schema(id=LONG), NEW_ALERTS, created_at=TIMESTAMP)
COMBATS = schema(schema(id=LONG), NEW_COMBATS, created_at=TIMESTAMP)

# Bronze zone
BRONZE_POSITIONS = schema(
    schema(msg_key=TEXT, msg_value=TEXT), _BROKER_FIELDS, ingest_date=DATE
)
# The same rows with Kafka's native column names, as written by external tools.
TOPIC_DUMP = schema(
    key=TEXT,
    value=TEXT,
    topic=TEXT,
    partition=INT,
    offset=LONG,
    kafka_ts=TIMESTAMP,
    ingest_date=DATE,
)
BRONZE_ALERTS = schema(ALERTS, ingest_date=DATE)
BRONZE_COMBATS = schema(COMBATS, ingest_date=DATE)

# Silver zone
SILVER_POSITIONS = schema(
    ts=LONG,
    event_time=TIMESTAMP,
    date=DATE,
    device_id=TEXT,
    faction=TEXT,
    status=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
SILVER_ALERTS = schema(BRONZE_ALERTS, event_time=TIMESTAMP, date=DATE)
SILVER_COMBATS = schema(BRONZE_COMBATS, event_time=TIMESTAMP, date=DATE)

# Gold zone
POSITIONS_PER_FACTION_DAY = schema(date=DATE, faction=TEXT, nb_positions=LONG)
ACTIVITY_PER_HOUR = schema(hour=INT, active_devices=LONG)
VOLUME_BY_DAY_TYPE = schema(is_weekend=BOOLEAN, nb_positions=LONG)
FACTION_RANKING = schema(winner_faction=TEXT, nb_wins=LONG)
COMBAT_HISTORY = schema(date=DATE, nb_combats=LONG)

# Summary tables for incremental runs
DEVICES = schema(device_id=TEXT)
DEVICE_HOURS = schema(hour=INT, device_id=TEXT)
DEVICE_SKETCHES = schema(date=DATE, hour=INT, sketch=BINARY)
FACTION_MEMBERSHIPS = schema(
    device_id=TEXT,
    valid_from=LONG,
    valid_to=LONG,
    faction=TEXT,
    previous_faction=TEXT,
    nb_readings=LONG,
)

# Quarantine
REJECTED_MESSAGES = schema(BRONZE_POSITIONS, reason=TEXT)
REFUSED_ALERTS = schema(schema(round_start=TIMESTAMP), NEW_ALERTS, violation=TEXT)
LATE_RESULTS = schema(schema(id=LONG), _ENCOUNTER, created_at=TIMESTAMP)

# Tables maintained by the streaming jobs
NOTIFICATIONS = schema(
    schema(alert_id=LONG), NEW_COMBATS, notification=TEXT, id_range=LONG
)
EVENT_TIME_ALERTS = schema(NEW_ALERTS, date=DATE)
DEVICE_STATE = schema(
    device_id=TEXT,
    first_ts=LONG,
    last_ts=LONG,
    faction=TEXT,
    status=TEXT,
    fix_ts=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    bucket=INT,
)
FACTION_ACTIVITY = schema(
    window_start=TIMESTAMP,
    faction=TEXT,
    nb_positions=LONG,
    active_devices=LONG,
    date=DATE,
)
LIVE_RANKING = schema(winner_faction=TEXT, nb_wins=LONG, last_win_ts=LONG, place=INT)
SILENCE_NOTICES = schema(
    device_id=TEXT,
    last_heard_at=TIMESTAMP,
    back_at=TIMESTAMP,
    silent_ms=LONG,
    withdrawn=BOOLEAN,
    date=DATE,
)
UNANSWERED_ALERTS = schema(schema(alert_id=LONG), _ENCOUNTER, created_at=TIMESTAMP)
