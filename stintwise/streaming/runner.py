"""Start streaming queries with a checkpoint location, a trigger and a suitable state store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Late laps are always accepted, so state is never evicted. RocksDB keeps it off-heap and
# checkpoints only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a single streaming query, using `progress` as its checkpoint location.

    With a trigger `interval` such as '10 seconds', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """

    progress: str
    interval: str | None = None

    def on_new_rows(
        self, df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its idempotency token. A replayed batch gets the same token."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        return self._start(df.writeStream.foreachBatch(process_batch))

    def on_updates(
        self, aggregates: DataFrame, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call `handler` with the aggregates updated by each micro-batch. The handler must be idempotent."""
        writer = aggregates.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: handler(batch_df)
        )
        with _apply_default_settings(aggregates.sparkSession, _STATE_SETTINGS):
            return self._start(writer)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` the user has not set. A query copies the session config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
