"""Streaming jobs that maintain live tables from lap messages and weather reports.

Each job incrementally processes the data received since its last run with the same `output_dir`, and returns
its table. If `every` is set to a trigger interval, such as '10 seconds', the job runs indefinitely instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stintwise.ml.models import FOREST_DEPTH, LAP_TIME_FOREST, LapModel
from stintwise.ml.training import find_saved_model
from stintwise.plans.messages import open_lap_topic
from stintwise.plans.models import train_forest
from stintwise.schema import CAR_KEYS, LAP_KEYS, RACE_KEYS, REQUIRED_COLUMNS, STINT_KEYS
from stintwise.sources.batches import BatchFolder, KeyedTable
from stintwise.sources.output import Output
from stintwise.sources.tables import Tables, stream_table
from stintwise.streaming import live_tables
from stintwise.streaming.runner import StreamRunner

__all__ = [
    "stream_dedupe_laps",
    "stream_enrich_laps",
    "stream_score_lap_times",
    "stream_stint_stats",
    "stream_pace_windows",
    "stream_pit_stops",
    "stream_race_order",
    "stream_tyre_degradation",
    "stream_circuit_weather",
]


def stream_dedupe_laps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each lap and quarantine messages without a valid lap key."""
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    quarantine = BatchFolder(spark, output.path("quarantine/live_laps"))
    laps = _run_upsert_stream(
        output,
        "laps",
        LAP_KEYS,
        every,
        live_tables.start_deduplication,
        messages,
        quarantine,
    )
    return laps.select(*LAP_KEYS, "msg_offset", "stint", "compound", "lap_time")


def stream_enrich_laps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich incoming laps with circuit, team, ranks and sector ratios, and append them to a table."""
    output = Output(spark, output_dir)
    inputs = open_lap_topic(spark, data_dir, topic).stream(), Tables(spark, data_dir)
    return _run_append_stream(
        output, "enriched_laps", every, live_tables.start_enrichment, *inputs
    )


def stream_score_lap_times(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
    model: str | None = None,
    forest_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Score incoming laps with a saved random forest lap time model.

    `model` defaults to the one in the output folder, which is trained on the stored laps if it does not exist yet.
    """
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    model = model or find_saved_model(LAP_TIME_FOREST, output)
    if not model:
        laps = Tables(spark, data_dir).laps(REQUIRED_COLUMNS["lap_time_model"])
        model = train_forest(laps, output, forest_depth).path
    inputs = messages, LapModel.load(spark, model)
    return _run_append_stream(
        output, "scored_laps", every, live_tables.start_scoring, *inputs
    )


def stream_stint_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running statistics for each stint."""
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    return _run_upsert_stream(
        output,
        "stints",
        STINT_KEYS,
        every,
        live_tables.start_stint_statistics,
        messages,
    )


def stream_pace_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate each race's pace over five-minute tumbling windows, using lap start time as the event time."""
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    return _run_upsert_stream(
        output,
        "pace",
        [*RACE_KEYS, "window_start"],
        every,
        live_tables.start_pace_windows,
        messages,
    )


def stream_pit_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each pit stop once both its entry and exit events have arrived, in either order."""
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    return _run_upsert_stream(
        output, "pit_stops", LAP_KEYS, every, live_tables.start_pit_stops, messages
    )


def stream_race_order(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each race's predicted finishing order, based on average lap time."""
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    return _run_upsert_stream(
        output, "race_order", CAR_KEYS, every, live_tables.start_race_order, messages
    )


def stream_tyre_degradation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each stint's tyre degradation rate as laps arrive."""
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    return _run_upsert_stream(
        output,
        "degradation",
        STINT_KEYS,
        every,
        live_tables.start_tyre_degradation,
        messages,
    )


def stream_circuit_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each circuit's latest weather and its impact on lap time."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    inputs = (
        stream_table(spark, "weather_reports", tables.path("weather_reports")),
        tables["circuits"],
    )
    return _run_upsert_stream(
        output,
        "weather",
        ["circuit"],
        every,
        live_tables.start_circuit_weather,
        *inputs,
    )


def _run_upsert_stream(
    output: Output,
    name: str,
    keys: Sequence[str],
    every: str | None,
    start: Callable[..., StreamingQuery],
    *inputs,
) -> DataFrame:
    sink = KeyedTable(output.spark, output.path(f"live/{name}"), keys)
    start(
        *inputs, sink, StreamRunner(output.path(f"progress/{name}"), every)
    ).awaitTermination()
    return sink.read()


def _run_append_stream(
    output: Output,
    name: str,
    every: str | None,
    start: Callable[..., StreamingQuery],
    *inputs,
) -> DataFrame:
    sink = BatchFolder(output.spark, output.path(f"live/{name}"))
    start(
        *inputs, sink, StreamRunner(output.path(f"progress/{name}"), every)
    ).awaitTermination()
    return sink.read()
