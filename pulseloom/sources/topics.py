"""Topic subscriptions backed by a landing folder or by Kafka."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.functions.json_values import to_json_message
from pulseloom.sinks.tables import Output
from pulseloom.sources.tables import read_stream

ALL_TOPICS = "*"
CONTROL_TOPIC = "control"

_PARTITION_BITS = 24


def split_names(setting: str) -> list[str]:
    """Split a semicolon-separated setting, dropping spaces, empty entries and duplicates."""
    return list(dict.fromkeys(filter(None, setting.replace(" ", "").split(";"))))


def subscribe(
    messages: DataFrame, topics: str, control_topic: str | None = None
) -> DataFrame:
    """Filter messages to the listed topics and the control topic; ``*`` matches every topic."""
    names = _topic_names(topics, control_topic)
    return (
        messages if ALL_TOPICS in names else messages.filter(F.col("topic").isin(names))
    )


@dataclass(frozen=True)
class Broker:
    """A message broker backed by Kafka ``servers`` (requires Spark's Kafka connector) or a landing ``folder``."""

    servers: str = ""
    folder: str = ""

    def __post_init__(self):
        if bool(self.servers) == bool(self.folder):
            raise ValueError("the broker needs either servers or a folder")

    def follow(
        self, spark: SparkSession, topics: str, control_topic: str | None = None
    ) -> DataFrame:
        """Return a stream of ``schemas.BROKER_RECORDS`` for the given topics."""
        if self.folder:
            records = read_stream(
                spark, self.folder, schemas.BROKER_RECORDS, recursiveFileLookup=True
            )
            return subscribe(records, topics, control_topic)
        return with_ingestion_time(
            spark.readStream.format("kafka").load(
                **build_kafka_options(self.servers, topics, control_topic)
            )
        )

    def publish(
        self, messages: DataFrame, topic: str, output: Output, name: str
    ) -> None:
        """Write rows as JSON records to the named table and, if configured, to Kafka (at-least-once delivery)."""
        value = to_json_message(*messages.columns).cast("binary").alias("value")
        records = output.write_table(
            name, messages.select(F.lit(topic).alias("topic"), value)
        )
        if self.servers:
            records.write.format("kafka").option(
                "kafka.bootstrap.servers", self.servers
            ).save()


def build_kafka_options(
    servers: str, topics: str, control_topic: str | None = None
) -> dict[str, str]:
    """Build the Kafka source options for a subscription."""
    names = _topic_names(topics, control_topic)
    if ALL_TOPICS in names:
        return {"kafka.bootstrap.servers": servers, "subscribePattern": ".*"}
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(names)}


def with_ingestion_time(records: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp to Kafka records as ``received_ms``. It is stable across retries."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "value",
        F.unix_millis(F.now()).alias("received_ms"),
    )


def to_topic_messages(records: DataFrame) -> DataFrame:
    """Convert broker records to topic messages.

    The message ID holds the offset in its high bits and a topic-partition hash in its low bits, so it
    is stable across re-reads and preserves order within a partition.
    """
    partition_hash = f"pmod(xxhash64(topic) % {2**_PARTITION_BITS} + `partition`, {2**_PARTITION_BITS})"
    message_id = f"CAST(`offset` AS decimal(19)) * {2**_PARTITION_BITS} + {partition_hash} AS message_id"
    return records.selectExpr(
        message_id, "topic", "received_ms", "string(value) AS payload"
    )


def _topic_names(topics: str, control_topic: str | None) -> list[str]:
    if not split_names(topics):
        raise ValueError("the topic list is empty")
    return split_names(f"{topics};{control_topic or ''}")
