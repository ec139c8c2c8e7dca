"""The lap topic, backed by a directory or Kafka.

In both backends a message has a `msg_offset` that increases in publish order, a `race_id` key, a
`sent_at` timestamp and a `payload`.
"""

import json
from contextlib import closing
from itertools import chain
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from stintwise.runtime import repartition_small_scan
from stintwise.schema import UNKNOWN_RACE_ID
from stintwise.sources import files
from stintwise.sources.batches import BatchFolder, get_last_offset
from stintwise.sources.tables import read_table, stream_table

BATCH_MESSAGES_CONF = "spark.stintwise.batchMessages"
# Kafka offsets are per partition, so `msg_offset` reserves this many values to encode the partition ID.
_MAX_PARTITIONS = 4096


class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = BatchFolder(spark, path)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return repartition_small_scan(read_table(self.spark, "lap_messages", self.path))

    def beginning(self, n: int) -> DataFrame:
        """Read up to an offset that covers the first `n` messages. Later payloads are not read."""
        messages = read_table(self.spark, "lap_messages", self.path)
        (cutoff,) = (
            messages.select("msg_offset")
            .orderBy("msg_offset")
            .limit(n)
            .selectExpr("max(msg_offset)")
            .first()
        )
        return messages.filter(messages["msg_offset"] <= cutoff)

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        return stream_table(self.spark, "lap_messages", self.path)

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Publish (`race_id`, `payload`) rows atomically. Passing a `token` makes the write idempotent."""
        messages_with_offsets = messages.selectExpr(
            f"{self._next_offset()} + monotonically_increasing_id() AS msg_offset",
            "race_id",
            f"{_as_utc('current_timestamp()')} AS sent_at",
            "payload",
        )
        self._folder.append(messages_with_offsets, token)

    def _next_offset(self) -> int:
        """Return the next offset, based on the newest non-empty batch or else on externally written files."""
        fallback_paths = [self.path] if files.exists(self.spark, self.path) else []
        batch_paths = (batch.path for batch in self._folder.newest_first())
        last_offset = get_last_offset(
            self.spark, chain(batch_paths, fallback_paths), "msg_offset"
        )
        return 0 if last_offset is None else last_offset + 1


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self.write_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "topic": name,
        }
        self.read_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": name,
            "startingOffsets": "earliest",
            # Each race maps to one Kafka partition; this splits a large race's partition across several tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        self.stream_options = self.read_options | {
            "maxOffsetsPerTrigger": spark.conf.get(BATCH_MESSAGES_CONF, "10000")
        }

    def read(self, **options: str) -> DataFrame:
        """Read all published messages. No consumer group is used, so every read starts at the earliest offset."""
        return from_kafka_records(
            self.spark.read.format("kafka")
            .options(**self.read_options, **options)
            .load()
        )

    def beginning(self, n: int) -> DataFrame:
        """Read up to an offset that covers the first `n` messages, doubling the range as offsets can have gaps."""
        ranges = self.offset_ranges()
        offset_span = max(n, 1)
        while True:
            cutoff = min(start for start, _ in ranges.values()) + offset_span
            end_offsets = {
                partition: min(max(cutoff, start), end)
                for partition, (start, end) in ranges.items()
            }
            messages = self.read(
                endingOffsets=json.dumps({self.write_options["topic"]: end_offsets})
            )
            if (
                all(cutoff >= end for _, end in ranges.values())
                or messages.count() >= n
            ):
                return messages
            offset_span *= 2

    def offset_ranges(self) -> dict[int, tuple[int, int]]:
        """Return each partition's start and exclusive end offset, using the connector's bundled Kafka client."""
        kafka = self.spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer_config = {
            "bootstrap.servers": self.write_options["kafka.bootstrap.servers"]
        }
        with closing(
            kafka.clients.consumer.KafkaConsumer(
                consumer_config, deserializer, deserializer
            )
        ) as consumer:
            partition_infos = consumer.partitionsFor(self.write_options["topic"])
            partitions = [
                kafka.common.TopicPartition(info.topic(), info.partition())
                for info in partition_infos
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            return {
                tp.partition(): (start_offsets[tp], end_offsets[tp])
                for tp in partitions
            }

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.stream_options).load()
        )

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Publish (`race_id`, `payload`) rows with at-least-once delivery. `token` is ignored."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at `uri`: either 'kafka://host:port[,host:port]/name' or a directory path."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(spark, parsed_uri.netloc, parsed_uri.path.lstrip("/"))
    return FolderTopic(spark, uri)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offsets are unique across partitions and preserve order within each race."""
    return records.selectExpr(
        f"`offset` * {_MAX_PARTITIONS} + `partition` AS msg_offset",
        f"coalesce(try_cast(string(key) AS BIGINT), {UNKNOWN_RACE_ID}) AS race_id",
        f"{_as_utc('`timestamp`')} AS sent_at",
        "string(value) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by race ID."""
    return messages.selectExpr("string(race_id) AS key", "payload AS value")


def _as_utc(timestamp_expr: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_expr}), TIMESTAMP_NTZ '1970-01-01')"
