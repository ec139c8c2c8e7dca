"""Streaming queries that publish laps from downloaded sessions to the topic and ingest them into the store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stintwise.operators.messages import (
    find_invalid_messages,
    decode_messages,
    encode_laps,
    to_lap_documents,
)
from stintwise.runtime import run_concurrently, repartition_small_scan
from stintwise.sources.batches import BatchFolder
from stintwise.sources.store import Store
from stintwise.sources.topic import Topic
from stintwise.streaming.runner import StreamRunner


def start_publishing(
    sessions: DataFrame, topic: Topic, runner: StreamRunner
) -> StreamingQuery:
    """Publish one message for each incoming session lap."""
    return runner.on_new_rows(encode_laps(sessions), topic.publish)


def start_ingest(
    messages: DataFrame, store: Store, quarantine: BatchFolder, runner: StreamRunner
) -> StreamingQuery:
    """Store each valid lap message as a document and quarantine invalid messages."""

    def ingest_batch(batch_df: DataFrame, batch_token: str) -> None:
        # Validating the payloads twice is cheaper than caching all their decoded fields.
        batch_df = repartition_small_scan(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: store.insert(
                to_lap_documents(decode_messages(batch_df)), batch_token
            ),
            lambda: quarantine.append(find_invalid_messages(batch_df), batch_token),
        )

    return runner.on_new_rows(messages, ingest_batch)


def start_tail(
    messages: DataFrame, num_rows: int, runner: StreamRunner
) -> StreamingQuery:
    """Print the latest `num_rows` messages of each batch to check that data is arriving."""
    return runner.on_new_rows(
        messages,
        lambda batch_df, _: batch_df.orderBy("msg_offset", ascending=False).show(
            num_rows, truncate=False
        ),
    )
