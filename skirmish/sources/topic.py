"""The positions topic, backed by Kafka or by a directory of Parquet files with the same records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, pmod

from skirmish import schemas
from skirmish.operators.running import with_running_total
from skirmish.rules import TOPIC_NAME, TOPIC_PARTITIONS
from skirmish.scratch import materialize
from skirmish.sources.files import Location
from skirmish.sources.table import Table

_MESSAGES_PER_BLOCK = 1_000_000

# Maps Spark's Kafka source columns to the columns of the message schema.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "kafka_ts",
}


def from_kafka(records: DataFrame) -> DataFrame:
    """Select and rename Kafka source columns to match the message schema."""
    return records.select(
        *(
            col(source_col).alias(target_col)
            for source_col, target_col in _KAFKA_COLUMNS.items()
        )
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the spark-sql-kafka connector, which receives any `options`."""

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    max_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # The default is one task per Kafka partition, even when a high-volume device causes skew.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.max_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, at most `max_per_trigger` per micro-batch."""
        return from_kafka(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish `msg_key` and `msg_value`. The producer partitions by key and sets the timestamp."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.write_options()).save()


@dataclass(frozen=True)
class FileTopic:
    """A file-backed topic for environments without a Kafka broker."""

    location: Location
    name: str = TOPIC_NAME
    max_per_trigger: int | None = None

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._table.read_or_empty()

    def stream(self) -> DataFrame:
        """Stream messages starting from the oldest file, at most `max_per_trigger` files per micro-batch."""
        self.location.make_folder()
        reader = self.location.spark.readStream.schema(schemas.MESSAGES)
        if self.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_per_trigger)
        return reader.parquet(str(self.location))

    def publish(self, messages: DataFrame) -> None:
        """Append `msg_key`, `msg_value` and `kafka_ts` in input order.

        As in Kafka, messages are partitioned by key and offsets are contiguous within each partition.
        Offsets are computed in blocks, so no task has to hold a whole partition.
        """
        partitioned_df = messages.withColumns(
            {
                "topic": lit(self.name),
                "msg_partition": pmod(F.hash("msg_key"), lit(TOPIC_PARTITIONS)),
                "serial": monotonically_increasing_id(),
            }
        )
        numbered_df = with_running_total(
            materialize(partitioned_df),
            ["msg_partition"],
            "serial",
            lit(1),
            _MESSAGES_PER_BLOCK,
        )
        max_offsets = dict(
            self.read().groupBy("msg_partition").agg(F.max("msg_offset")).collect()
        )
        last_offsets = lit(
            [max_offsets.get(partition, -1) for partition in range(TOPIC_PARTITIONS)]
        )
        offset = get(last_offsets, "msg_partition") + col("running_total")
        self._table.append(numbered_df.withColumn("msg_offset", offset))

    @property
    def _table(self) -> Table:
        return Table(self.location, schemas.MESSAGES)


type Topic = KafkaTopic | FileTopic


def open_topic(
    spark: SparkSession, address: str, max_per_trigger: int | None = None
) -> Topic:
    """Open a topic from a `kafka://host:port[,host:port][/name][?option=value&...]` URL or a directory path."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        name = url.path.strip("/") or TOPIC_NAME
        return KafkaTopic(
            spark, url.netloc, name, max_per_trigger, dict(parse_qsl(url.query))
        )
    return FileTopic(Location(spark, address), max_per_trigger=max_per_trigger)
