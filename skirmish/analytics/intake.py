"""Ingestion monitoring: offset gaps, schema drift, late data, clock offsets and partition skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from skirmish import schemas
from skirmish.functions.clock import timestamp_to_utc_date, delay_ms, utc_date
from skirmish.functions.payload import json_type
from skirmish.game.curation import is_timely, filter_valid_positions
from skirmish.operators.sequences import with_previous
from skirmish.session import setting

_OFFSETS_PER_BLOCK = 2**18


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing Kafka offset ranges, with the broker timestamps before and after each gap."""
    partition_cols = ["topic", "msg_partition"]
    offsets = records.groupBy(*partition_cols, "msg_offset").agg(
        F.min("kafka_ts").alias("kafka_ts")
    )
    prev_offset = col("prev_msg_offset")
    offset = col("msg_offset")
    return (
        with_previous(
            offsets,
            partition_cols,
            ["kafka_ts"],
            order="msg_offset",
            block=_OFFSETS_PER_BLOCK,
        )
        .filter(offset > prev_offset + 1)
        .select(
            *partition_cols,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("nb_missing"),
            col("prev_kafka_ts").alias("before_ts"),
            col("kafka_ts").alias("after_ts"),
        )
    )


def payload_field_drift(bronze: DataFrame) -> DataFrame:
    """Profile top-level payload fields by JSON type and flag whether each matches the read schema."""
    with setting(bronze.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        fields = try_variant_get(
            try_parse_json("msg_value"), "$", "map<string,variant>"
        )
        entries = bronze.select(
            "ingest_date", explode(fields).alias("field_name", "value")
        )
    expected_fields = [
        f"{field.name}:{'string' if field.dataType == schemas.TEXT else 'number'}"
        for field in schemas.PAYLOAD
    ]
    return (
        entries.select(
            "ingest_date", "field_name", schema_of_variant("value").alias("spelled")
        )
        .groupBy("field_name", json_type("spelled").alias("json_type"))
        .agg(
            count("*").alias("nb_messages"),
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
        )
        .withColumn(
            "expected", concat_ws(":", "field_name", "json_type").isin(expected_fields)
        )
    )


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Summarize readings by event date and arrival date, with each event date's cumulative completeness."""
    arrival_stats = (
        readings.filter(col("ts").isNotNull())
        .groupBy(
            utc_date("ts").alias("event_date"),
            timestamp_to_utc_date("received_at").alias("arrival_date"),
        )
        .agg(
            count("*").alias("nb_readings"),
            count_distinct("device_id").alias("nb_devices"),
            F.max(delay_ms("received_at")).alias("max_delay_ms"),
        )
    )
    event_date_window = Window.partitionBy("event_date")
    reading_count = F.sum("nb_readings")
    return arrival_stats.select(
        "event_date",
        "arrival_date",
        datediff("arrival_date", "event_date").alias("days_late"),
        "nb_readings",
        "nb_devices",
        "max_delay_ms",
        (
            reading_count.over(event_date_window.orderBy("arrival_date"))
            / reading_count.over(event_date_window)
        ).alias("complete_share"),
    )


def estimate_clock_offsets(readings: DataFrame) -> DataFrame:
    """Estimate the clock offset and count untimely readings per device and arrival date.

    Network latency is never negative, so the minimum delay among timely readings approximates the offset.
    `offset_ms` is negative if the device clock is ahead, and null if no reading was timely.
    """
    return (
        filter_valid_positions(readings)
        .groupBy("device_id", timestamp_to_utc_date("received_at").alias("date"))
        .agg(
            count("*").alias("nb_readings"),
            count_if(~is_timely()).alias("nb_untimely"),
            F.min(when(is_timely(), delay_ms("received_at"))).alias("offset_ms"),
        )
    )


def partition_load(bronze: DataFrame) -> DataFrame:
    """Compute each Kafka partition's daily volume, share of the topic's messages and most frequent key."""
    partition_cols = ["date", "topic", "msg_partition"]
    key_stats = (
        bronze.withColumnRenamed("ingest_date", "date")
        .groupBy(*partition_cols, "msg_key")
        .agg(
            count("*").alias("messages"),
            F.sum(octet_length("msg_value")).alias("bytes"),
        )
    )
    topic_total = F.sum("nb_messages").over(Window.partitionBy("date", "topic"))
    return (
        key_stats.groupBy(*partition_cols)
        .agg(
            F.sum("messages").alias("nb_messages"),
            coalesce(F.sum("bytes"), lit(0)).alias("nb_bytes"),
            F.min(struct(-col("messages"), "msg_key"))["msg_key"].alias("top_key"),
            (F.max("messages") / F.sum("messages")).alias("top_key_share"),
        )
        .withColumn("topic_share", col("nb_messages") / topic_total)
    )
