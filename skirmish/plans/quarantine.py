"""Jobs that quarantine invalid rows with a rejection reason and report data quality counts."""

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from skirmish.functions.payload import is_json_object
from skirmish.game.curation import READING_KEY, decode_positions, is_valid_position
from skirmish.game.detection import check_contract, refused
from skirmish.scratch import materialize
from skirmish.sources.table import Table

log = logging.getLogger(__name__)

REJECTION_REASONS = ("empty", "not_object", "no_device", "no_ts")


def quarantine_alerts(alerts: DataFrame, quarantine: Table) -> dict[str, int]:
    """Overwrite `quarantine` with alerts that violate database constraints; return accepted and refused counts."""
    observation = Observation()
    validated = check_contract(alerts).observe(observation, count("*").alias("alerts"))
    refused_count = quarantine.replace(refused(validated))
    counts = {
        "accepted": observation.get.get("alerts", 0) - refused_count,
        "refused": refused_count,
    }
    log.info("checked alerts: %s", counts)
    return counts


def audit_payloads(bronze: DataFrame, quarantine: Table) -> DataFrame:
    """Overwrite `quarantine` with the messages that fail silver validation and build a quality report.

    Returns message counts per `ingest_date`: the total, rejections by reason, duplicate readings
    and first occurrences.
    """
    payload = col("msg_value")
    rejection_reason = (
        when(is_valid_position(), None)
        .when(payload.isNull() | (payload == ""), "empty")
        .when(~is_json_object(payload), "not_object")
        .when(col("device_id").isNull(), "no_device")
        .otherwise("no_ts")
    )
    is_rejected = col("reason").isNotNull()
    # Materialize so payloads are parsed once. Keep the full message only for the few rejected rows.
    classified = materialize(
        decode_positions(bronze, *bronze.columns)
        .withColumn("reason", rejection_reason)
        .withColumn("message", when(is_rejected, struct(*bronze.columns)))
        .select("ingest_date", "reason", *READING_KEY, "message")
    )
    quarantine.replace(classified.filter(is_rejected).select("message.*", "reason"))

    first_ingest_date = F.min("ingest_date").over(Window.partitionBy(*READING_KEY))
    message_counts = (
        classified.groupBy(*READING_KEY, "ingest_date", "reason")
        .count()
        .withColumn("is_kept", ~is_rejected & (col("ingest_date") == first_ingest_date))
    )

    def count_with_reason(reason: str | None) -> Column:
        return F.sum(when(col("reason").eqNullSafe(reason), col("count")).otherwise(0))

    return message_counts.groupBy("ingest_date").agg(
        F.sum("count").alias("nb_messages"),
        *(
            count_with_reason(reason).alias(f"nb_{reason}")
            for reason in REJECTION_REASONS
        ),
        (count_with_reason(None) - count_if("is_kept")).alias("nb_repeats"),
        count_if("is_kept").alias("nb_kept"),
    )
