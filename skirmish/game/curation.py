"""Transforms that clean raw records: decoding, validation, deduplication and derived time columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofweek,
    inline,
    lit,
    nullif,
    timestamp_millis,
)

from skirmish import schemas
from skirmish.functions import ColumnOrName
from skirmish.functions.clock import (
    timestamp_to_utc_date,
    delay_ms,
    is_weekend,
    utc_date,
    utc_hour,
)
from skirmish.functions.geo import is_valid_coordinate
from skirmish.functions.payload import encode_position, finite_or_null, parse_position
from skirmish.operators.ranking import keep_first_per_key
from skirmish.rules import MAX_CLOCK_OFFSET_MS

# Deduplication keys. `ts` comes first because Spark sorts fastest on a high-cardinality numeric column.
READING_KEY = ("ts", "device_id")
ENCOUNTER_KEY = ("ts", "device_a", "device_b")

# Tie-breakers: among rows with the same key, keep the first in ascending order of these columns.
READING_PRECEDENCE = ("latitude", "longitude", "faction", "status")
ALERT_PRECEDENCE = ("distance_m", "id")
COMBAT_PRECEDENCE = ("id", "winner_faction")
# Results resolved in a single batch get their ids in arbitrary order, so `id` is not used here.
REPLAYED_COMBAT_PRECEDENCE = ("winner_faction", "loser_faction")


def to_messages(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a topic message, keyed by device and timestamped with its arrival time."""
    return readings.select(
        col("device_id").cast("binary").alias("msg_key"),
        encode_position().cast("binary").alias("msg_value"),
        col("received_at").alias("kafka_ts"),
    )


def to_raw_envelope(messages: DataFrame) -> DataFrame:
    """Convert topic messages to bronze rows: unparsed strings, with `ingest_date` taken from the broker timestamp."""
    return messages.withColumns(
        {
            "msg_key": col("msg_key").cast("string"),
            "msg_value": col("msg_value").cast("string"),
            "ingest_date": timestamp_to_utc_date("kafka_ts"),
        }
    )


def decode_positions(messages: DataFrame, *passthrough_cols: ColumnOrName) -> DataFrame:
    """Return `passthrough_cols` and the six parsed payload fields. Malformed input yields nulls, never an error."""
    # Unpacking through a generator parses each payload once. A plain projection would be parsed
    # again for every filter that the optimizer pushes below it.
    parsed = messages.select(
        *passthrough_cols, inline(array(parse_position("msg_value")))
    )
    coordinate_cols = {name: finite_or_null(name) for name in ("latitude", "longitude")}
    return parsed.withColumnRenamed("deviceId", "device_id").withColumns(
        coordinate_cols
    )


def to_readings(messages: DataFrame) -> DataFrame:
    """Deserialize messages to readings, using the broker timestamp as `received_at`. Inverse of `to_messages`."""
    return decode_positions(messages, col("kafka_ts").alias("received_at")).select(
        *schemas.READINGS.names
    )


def is_valid_position() -> Column:
    """Check that `device_id` and `ts` are non-null. No other fields are validated."""
    return col("device_id").isNotNull() & col("ts").isNotNull()


def is_timely() -> Column:
    """Check that a reading is valid and arrived within ten minutes before or after its event time."""
    return is_valid_position() & (F.abs(delay_ms("received_at")) <= MAX_CLOCK_OFFSET_MS)


def filter_valid_positions(readings: DataFrame) -> DataFrame:
    """Return the readings that pass silver validation."""
    return readings.filter(is_valid_position())


def faction_or_null(col_name: str = "faction") -> Column:
    """Replace empty strings in a faction column with null."""
    return nullif(col(col_name), lit(""))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add the `event_time` timestamp and UTC `date` columns, derived from `ts`."""
    return df.withColumns(
        {"event_time": timestamp_millis("ts"), "date": utc_date("ts")}
    )


def with_archive_date(df: DataFrame) -> DataFrame:
    """Add `ingest_date` to database rows, derived from event time rather than insertion time."""
    return df.withColumn("ingest_date", utc_date("ts"))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the `hour`, `dow` (1 is Sunday) and `is_weekend` columns, derived from `ts`."""
    date = utc_date("ts")
    return df.withColumns(
        {"hour": utc_hour("ts"), "dow": dayofweek(date), "is_weekend": is_weekend(date)}
    )


def dedupe_positions(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by device and timestamp."""
    return keep_first_per_key(
        readings.select(*READING_KEY, *READING_PRECEDENCE),
        READING_KEY,
        READING_PRECEDENCE,
    )


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts by encounter, keeping the shortest distance and breaking ties by lowest id."""
    return keep_first_per_key(alerts, ENCOUNTER_KEY, ALERT_PRECEDENCE)


def dedupe_combats(
    combats: DataFrame, precedence: Sequence[str] = COMBAT_PRECEDENCE
) -> DataFrame:
    """Deduplicate combat results by encounter, keeping the first inserted by default."""
    return keep_first_per_key(combats, ENCOUNTER_KEY, precedence)


def distinct_encounters(alerts: DataFrame) -> DataFrame:
    """Return the distinct encounter keys. Cheaper than `dedupe_alerts` when only the keys are needed."""
    return alerts.select(*ENCOUNTER_KEY).distinct()


def curate_readings(readings: DataFrame) -> DataFrame:
    """Validate and deduplicate decoded readings into silver position rows."""
    valid_readings = filter_valid_positions(readings).withColumn(
        "faction", faction_or_null()
    )
    return with_event_time(dedupe_positions(valid_readings)).select(
        *schemas.SILVER_POSITIONS.names
    )


def curate_positions(messages: DataFrame) -> DataFrame:
    """Transform topic or bronze messages into silver position rows."""
    return curate_readings(decode_positions(messages))


def curate_alerts(archived: DataFrame) -> DataFrame:
    """Transform archived alerts into silver alert rows."""
    return with_event_time(dedupe_alerts(archived))


def curate_combats(
    archived: DataFrame, precedence: Sequence[str] = COMBAT_PRECEDENCE
) -> DataFrame:
    """Transform archived combat results into silver combat rows."""
    return with_event_time(dedupe_combats(archived, precedence))


def filter_geolocated_readings(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Return valid readings with in-range coordinates and no nulls in `required_cols`."""
    return (
        filter_valid_positions(readings)
        .filter(is_valid_coordinate())
        .dropna(subset=["device_id", *required_cols])
    )


def fixes(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Return one valid position per device and timestamp, including `required_cols`, which must be non-null."""
    value_cols = ("latitude", "longitude", *required_cols)
    return keep_first_per_key(
        filter_geolocated_readings(readings, *required_cols).select(
            *READING_KEY, *value_cols
        ),
        READING_KEY,
        value_cols,
    )
