"""Topics of keyed JSON messages: file-backed topics with exactly-once writes, and Kafka topics."""

import time
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidwright.functions.json import JSON_OPTIONS
from bidwright.sources import schemas
from bidwright.sources.decode import evaluate_once
from bidwright.storage.tables import AppendTable

KAFKA_PREFIX = "kafka://"

# A Kafka message ID packs the offset into the high bits and the partition number into the low bits.
_PARTITION_BITS = 16

# Payloads are mostly digits, which Parquet's default codec cannot compress.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def message_key(payload: Column | str = "payload") -> Column:
    """Hash the payload to distribute messages evenly across a topic's partitions."""
    return F.hex(F.xxhash64(payload))


class StoredTopic(AppendTable):
    """A file-backed topic. Its `path` can be passed to any job as a feed location."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schemas.TOPIC_SCHEMA)
        self._options = _COMPRESSION
        self._published: deque[tuple[float, str]] = deque()

    def publish(
        self, df: DataFrame, batch_id: int, payload: Column, arrived: Column
    ) -> DataFrame:
        """Append and return one message per row. Use the `msg_id` column if present, otherwise generate a hash ID."""
        messages = df.withColumns({"payload": payload, "arrived": arrived})
        if "msg_id" not in df.columns:
            messages = messages.withColumn("msg_id", F.xxhash64("arrived", "payload"))
        return self.append(messages.withColumn("msg_key", message_key()), batch_id)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream messages, at most `batch_limit` files per micro-batch, ignoring parts deleted during file listing."""
        limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True, **limit_options
        )
        return reader.load(self.path, "parquet", self.schema)

    def retire(self, cutoff: float) -> None:
        """Delete the parts that this run published before the Unix timestamp `cutoff`."""
        while self._published and self._published[0][0] < cutoff:
            self._discard(self._published.popleft()[1])

    def _commit(self, staging_path: str, name: str) -> None:
        super()._commit(staging_path, name)
        self._published.append((time.time(), name))


def parse_payloads(messages: DataFrame, schema: str, *extra_cols: str) -> DataFrame:
    """Parse internal JSON payloads, returning `msg_id`, `arrived`, the payload fields and `extra_cols`."""
    parsed_df = evaluate_once(
        messages, members=F.from_json("payload", schema, JSON_OPTIONS)
    )
    return parsed_df.select("msg_id", "arrived", "members.*", *extra_cols)


def parse_kafka_location(location: str) -> tuple[dict[str, str], str]:
    """Parse `kafka://host:port[,host:port]/topic` into connector options and a topic name."""
    servers, _, topic = location.removeprefix(KAFKA_PREFIX).partition("/")
    if not (location.startswith(KAFKA_PREFIX) and servers and topic):
        raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
    return {"kafka.bootstrap.servers": servers}, topic


def from_kafka(records: DataFrame, schema: str) -> DataFrame:
    """Convert Kafka records to a feed's schema. The topic's timestamp type should be `LogAppendTime`.

    The record value is passed through for feeds with a single text column, and parsed as JSON otherwise.
    """
    feed_schema = StructType.fromDDL(schema)
    body = StructType(
        [
            field
            for field in feed_schema
            if field.name not in ("msg_id", "arrived", "landed")
        ]
    )
    value = F.col("value").cast("string")
    parsed = (
        F.struct(value.alias(body.names[0]))
        if len(body) == 1
        else F.from_json(value, body, {"timeZone": "UTC"})
    )
    feed_df = records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        F.col("timestamp").alias("arrived"),
        F.col("timestamp").alias("landed"),
        F.inline_outer(F.array(parsed)),
    )
    return feed_df.select(*feed_schema.names)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert stored topic messages to the `key` and `value` columns expected by the Kafka sink."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )
