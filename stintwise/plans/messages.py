"""Jobs that decode, validate and profile messages in the lap topic."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.conversion import cast_laps
from stintwise.operators.messages import (
    decode_messages,
    profile_message_fields,
    find_message_errors,
    extract_laps,
)
from stintwise.sources.output import Output
from stintwise.sources.tables import Tables
from stintwise.sources.topic import Topic, open_topic

__all__ = [
    "decode_lap_messages",
    "validate_lap_messages",
    "read_topic_head",
    "message_field_census",
]

_log = logging.getLogger(__name__)


def open_lap_topic(spark: SparkSession, data_dir: str, address: str | None) -> Topic:
    """Open the topic at `address`, defaulting to the `lap_messages` input table."""
    return open_topic(spark, address or Tables(spark, data_dir).path("lap_messages"))


def decode_lap_messages(
    spark: SparkSession, data_dir: str, *, topic: str | None = None
) -> DataFrame:
    """Decode the topic into a typed lap table with all fields, dropping messages that are not JSON objects."""
    return extract_laps(open_lap_topic(spark, data_dir, topic).read())


def validate_lap_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None
) -> DataFrame:
    """Quarantine messages that are invalid or would silently lose values when parsed, and count them by reason."""
    output = Output(spark, output_dir)
    errors = output.table(
        "quarantine/faulty_messages",
        find_message_errors(open_lap_topic(spark, data_dir, topic).read()),
    )
    counts = output.table(
        "faults_by_reason",
        errors.groupBy("reason").count().withColumnRenamed("count", "messages"),
    )
    _log.info("faulty messages by reason: %s", dict(counts.collect()))
    return errors


def read_topic_head(
    spark: SparkSession, data_dir: str, *, topic: str | None = None, limit: int = 1000
) -> DataFrame:
    """Preview the first `limit` messages in the topic, including invalid ones."""
    head = (
        open_lap_topic(spark, data_dir, topic)
        .beginning(limit)
        .orderBy("msg_offset")
        .limit(limit)
    )
    decoded = decode_messages(head, ["driver", "compound", "lap_number", "lap_time"])
    return cast_laps(decoded).drop("sent_at", "payload")


def message_field_census(
    spark: SparkSession, data_dir: str, *, topic: str | None = None
) -> DataFrame:
    """Profile the observed message schema: which keys occur, how often, and with which value types."""
    return profile_message_fields(open_lap_topic(spark, data_dir, topic).read())
