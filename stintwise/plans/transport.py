"""Jobs that archive downloaded session laps, publish them to the topic and ingest them into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stintwise.operators.conversion import cast_laps, cast_session_laps
from stintwise.operators.messages import decode_messages, encode_laps, extract_laps
from stintwise.runtime import new_run_path
from stintwise.schema import PIT_TIMES, RACE_KEYS, SECTOR_TIMES
from stintwise.sources.archive import (
    ARCHIVE_PARTITION_COLUMNS,
    load_sessions,
    with_archive_partitions,
)
from stintwise.sources.batches import BatchFolder
from stintwise.sources.output import Output
from stintwise.sources.store import open_store
from stintwise.sources.tables import Tables, read_table, stream_table
from stintwise.sources.topic import open_topic
from stintwise.streaming.runner import StreamRunner
from stintwise.streaming.transport import start_ingest, start_publishing, start_tail

__all__ = [
    "publish_sessions",
    "watch_sessions",
    "ingest_topic",
    "tail_topic",
    "publish_session_laps",
    "stream_publish_laps",
    "stream_ingest_laps",
    "session_to_store",
    "load_season_sessions",
]


def publish_sessions(
    spark: SparkSession, sessions: str, topic: str, *, file_format: str = "parquet"
) -> None:
    """Publish each lap in the downloaded session files to the topic as a JSON message."""
    open_topic(spark, topic).publish(
        encode_laps(read_table(spark, "session_laps", sessions, file_format))
    )


def watch_sessions(
    spark: SparkSession,
    sessions: str,
    topic: str,
    progress: str,
    *,
    every: str | None = None,
) -> None:
    """Publish laps from unprocessed session files, and optionally keep watching for new files."""
    lap_stream = stream_table(spark, "session_laps", sessions)
    start_publishing(
        lap_stream, open_topic(spark, topic), StreamRunner(progress, every)
    ).awaitTermination()


def ingest_topic(
    spark: SparkSession,
    topic: str,
    store: str,
    progress: str,
    *,
    quarantine: str | None = None,
    every: str | None = None,
) -> None:
    """Ingest new topic messages into the store, either once or at the trigger interval `every`.

    Invalid messages are written to `quarantine`, which defaults to `<progress>/quarantine`.
    """
    quarantine_sink = BatchFolder(spark, quarantine or f"{progress}/quarantine")
    messages = open_topic(spark, topic).stream()
    start_ingest(
        messages,
        open_store(spark, store),
        quarantine_sink,
        StreamRunner(progress, every),
    ).awaitTermination()


def tail_topic(
    spark: SparkSession, topic: str, *, lines: int = 20, every: str | None = None
) -> None:
    """Print the topic's latest messages without affecting other consumers' offsets."""
    runner = StreamRunner(new_run_path(spark), every)
    start_tail(open_topic(spark, topic).stream(), lines, runner).awaitTermination()


def publish_session_laps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the downloaded laps to `topic` in the output folder, and return the newly published messages."""
    topic = Output(spark, output_dir).path("topic")
    publish_sessions(spark, Tables(spark, data_dir).path("session_laps"), topic)
    numeric_columns = ["lap_number", "lap_time", *PIT_TIMES]
    latest_batch = open_topic(spark, BatchFolder(spark, topic).newest().path).read()
    decoded = decode_messages(
        latest_batch, ["driver", "session_time", "lap_start_date", *numeric_columns]
    )
    return cast_laps(decoded).selectExpr(
        *RACE_KEYS,
        "driver",
        "session_time AS time_text",
        "lap_start_date AS start_date_text",
        *numeric_columns,
        "payload",
    )


def stream_publish_laps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each downloaded lap exactly once across reruns, and return all laps in the topic."""
    output = Output(spark, output_dir)
    topic = output.path("topic")
    watch_sessions(
        spark,
        Tables(spark, data_dir).path("session_laps"),
        topic,
        output.path("progress/publish"),
    )
    columns = [
        "driver",
        "compound",
        "deleted_reason",
        "lap_number",
        "lap_time",
        "speed_i1",
    ]
    return extract_laps(open_topic(spark, topic).read(), columns).drop("msg_offset")


def stream_ingest_laps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the lap messages into `store` in the output folder, and return its documents."""
    output = Output(spark, output_dir)
    stored_laps = _ingest_topic(output, Tables(spark, data_dir).path("lap_messages"))
    return stored_laps.selectExpr(
        "doc_id AS msg_offset",
        *RACE_KEYS,
        "driver",
        "compound",
        "lap_number",
        "stint",
        "lap_time",
    )


def session_to_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the downloaded laps to a topic, ingest them into a store, and return per-race audit metrics."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    topic = output.path("topic")
    watch_sessions(
        spark, tables.path("session_laps"), topic, output.path("progress/publish")
    )
    stored_laps = _ingest_topic(output, topic)

    source_counts = (
        tables["session_laps"].groupBy(*RACE_KEYS).agg(count("*").alias("source_laps"))
    )
    published_counts = (
        open_topic(spark, topic)
        .read()
        .groupBy(*RACE_KEYS)
        .agg(count("*").alias("published"))
    )
    store_stats = stored_laps.groupBy(*RACE_KEYS).agg(
        count("*").alias("stored"),
        expr("count(DISTINCT nullif(driver, '')) AS drivers"),
        count("lap_time").alias("timed_laps"),
        F.min("lap_time").alias("best_lap_time"),
        F.sum("lap_time").alias("total_lap_time"),
    )
    audit = source_counts.join(published_counts, RACE_KEYS, "left").join(
        store_stats, RACE_KEYS, "left"
    )
    return audit.fillna(0, ["published", "stored", "drivers", "timed_laps"])


def load_season_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    season: int = 2023,
    session_code: str = "R",
    event: str | None = None,
) -> DataFrame:
    """Archive the downloaded laps partitioned by season, event and session, then read the requested partitions."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    output.write(
        "sessions",
        with_archive_partitions(tables["session_laps"], tables["races"]),
        ARCHIVE_PARTITION_COLUMNS,
    )
    laps = cast_session_laps(
        load_sessions(spark, output.path("sessions"), season, session_code, event)
    )
    return laps.select(
        *RACE_KEYS,
        "event_name",
        "driver",
        "compound",
        "lap_number",
        "lap_time",
        *SECTOR_TIMES,
        "lap_start_date",
    )


def _ingest_topic(output: Output, topic: str) -> DataFrame:
    store = output.path("store")
    quarantine = output.path("quarantine/ingest")
    ingest_topic(
        output.spark,
        topic,
        store,
        output.path("progress/ingest"),
        quarantine=quarantine,
    )
    return cast_laps(open_store(output.spark, store).read())
