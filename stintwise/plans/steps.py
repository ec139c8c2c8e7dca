"""Run a single analysis step against the store or directly against the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stintwise.operators.messages import (
    find_invalid_messages,
    decode_messages,
    to_lap_documents,
)
from stintwise.plans import cleaning, exploration, forecast, models, strategy
from stintwise.runtime import checkpoint, run_concurrently
from stintwise.schema import CAR_KEYS
from stintwise.sources import files
from stintwise.sources.output import Output
from stintwise.sources.store import read_stored_laps
from stintwise.sources.tables import Tables
from stintwise.sources.topic import open_topic
from stintwise.validation import InputError, require_laps

__all__ = ["run_step", "single_step_analysis"]

# Each job saves or checkpoints its result, so the result no longer depends on the source store.
STEPS = {
    job.__name__: job
    for job in (
        cleaning.clean_laps,
        exploration.explore_laps,
        strategy.stint_analysis,
        forecast.race_prediction,
        models.lap_time_ensemble_model,
        models.lap_time_forest_model,
        models.degradation_boosted_model,
        models.stint_degradation_model,
    )
}


def run_step(
    spark: SparkSession,
    step: str,
    tables: str,
    *,
    store: str | None = None,
    topic: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one analysis step on laps from a store or a topic, and write only that step's outputs.

    A topic is read from the earliest offset without committing offsets. Invalid messages are quarantined.
    """
    if step not in STEPS:
        raise InputError(f"there is no step {step!r}; choose one of {', '.join(STEPS)}")
    if store and topic:
        raise InputError("a step reads either a store or a topic, not both")
    output = Output(spark, output_dir)
    if not topic:
        require_laps(read_stored_laps(Tables(spark, tables), store))
        return STEPS[step](spark, tables, output_dir=output.folder, store=store)

    messages = checkpoint(open_topic(spark, topic).read())
    with files.scratch_folder(spark) as temp_dir:
        staging = Output(spark, temp_dir)
        documents, _ = run_concurrently(
            spark,
            lambda: staging.table("store", to_lap_documents(decode_messages(messages))),
            lambda: output.write(
                "quarantine/broken_messages", find_invalid_messages(messages)
            ),
        )
        require_laps(documents, "the topic")
        return STEPS[step](
            spark, tables, output_dir=output.folder, store=staging.path("store")
        )


def single_step_analysis(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Forecast races from the store and from the topic into separate subfolders, without training a model."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)

    def run_forecast(source: str, table_name: str) -> DataFrame:
        options = {source: tables.path(table_name), "output_dir": output.path(source)}
        predictions = run_step(spark, "race_prediction", data_dir, **options)
        return predictions.select(
            lit(source).alias("source"),
            *CAR_KEYS,
            "team_name",
            *forecast.OUTCOME_COLUMNS,
        )

    store_forecast, topic_forecast = run_concurrently(
        spark,
        lambda: run_forecast("store", "lap_docs"),
        lambda: run_forecast("topic", "lap_messages"),
    )
    return store_forecast.union(topic_forecast)
