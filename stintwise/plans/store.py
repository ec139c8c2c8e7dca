"""Lap store maintenance jobs: profiling, completeness checks, reconciliation, deduplication and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stintwise.operators import deliveries
from stintwise.operators.conversion import cast_laps
from stintwise.operators.messages import extract_laps
from stintwise.operators.profiling import profile_fields, check_required_fields
from stintwise.plans.messages import open_lap_topic
from stintwise.runtime import checkpoint, run_concurrently
from stintwise.schema import LAP_KEYS, LAP_COLUMNS, RACE_KEYS
from stintwise.sources.batches import BatchFolder, KeyedTable
from stintwise.sources.output import Output
from stintwise.sources.tables import Tables
from stintwise.streaming.live_tables import start_lap_merge
from stintwise.streaming.runner import StreamRunner

__all__ = [
    "lap_table_profile",
    "required_fields_check",
    "duplicate_delivery_report",
    "approx_distinct_laps",
    "missing_lap_ranges",
    "reconcile_topic_with_store",
    "dedupe_laps",
    "upsert_lap_store",
]


def lap_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lap field in the store: its type and its null, blank, invalid and usable counts."""
    return profile_fields(Tables(spark, data_dir)["lap_docs"])


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which analyses can run for each race and which required fields are missing."""
    return check_required_fields(Tables(spark, data_dir)["lap_docs"])


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many laps are duplicated in each race and how many have conflicting lap times."""
    return deliveries.build_duplicate_report(Tables(spark, data_dir).laps())


def approx_distinct_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct laps, stints and drivers per season as a cheap check for duplicate deliveries."""
    tables = Tables(spark, data_dir)
    return deliveries.estimate_distinct_counts(tables.laps(), tables["races"])


def missing_lap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of lap numbers missing from each car's stored lap sequence."""
    return deliveries.find_missing_lap_ranges(Tables(spark, data_dir).laps())


def reconcile_topic_with_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None
) -> DataFrame:
    """Reconcile the topic with the store, and write laps that are missing from the store or differ in lap time."""
    topic_laps = extract_laps(
        open_lap_topic(spark, data_dir, topic).read(),
        ["driver", "lap_number", "lap_time"],
    )
    reconciled = checkpoint(
        deliveries.reconcile_laps(topic_laps, Tables(spark, data_dir).laps())
    )
    Output(spark, output_dir).write(
        "laps_to_resend", reconciled.filter("status IN ('only_in_topic', 'differing')")
    )
    return deliveries.count_laps_by_status(reconciled)


def dedupe_laps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored laps, keeping the latest document per lap, and quarantine documents with missing keys."""
    documents = Tables(spark, data_dir)["lap_docs"]
    output = Output(spark, output_dir)
    latest_laps = deliveries.get_latest_laps(
        cast_laps(documents), "doc_id", count("*").alias("copies")
    )
    laps, _ = run_concurrently(
        spark,
        lambda: output.table("unique_laps", latest_laps),
        lambda: output.write(
            "quarantine/keyless_documents",
            deliveries.find_documents_missing_keys(documents),
        ),
    )
    return laps.select(*LAP_KEYS, "doc_id", "stint", "compound", "lap_time", "copies")


def upsert_lap_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None
) -> DataFrame:
    """Upsert topic messages into a table with one row per lap, so that a resent lap replaces the stored one.

    The first run seeds the table from the store. Each run then merges unprocessed messages, keeping the
    highest offset per lap regardless of arrival order. An interrupted run is safe to retry.
    """
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    table = KeyedTable(spark, output.path("merged_laps"), LAP_KEYS)
    if not table.exists():
        _seed_from_store(table, Tables(spark, data_dir)["lap_docs"], output)
    quarantine = BatchFolder(spark, output.path("quarantine/unmerged_messages"))
    start_lap_merge(
        messages, quarantine, table, StreamRunner(output.path("progress/merged_laps"))
    ).awaitTermination()
    return table.read().select(*LAP_KEYS, "stint", "compound", "lap_time", "origin")


def _seed_from_store(table: KeyedTable, documents: DataFrame, output: Output) -> None:
    output.write(
        "quarantine/keyless_documents",
        deliveries.find_documents_missing_keys(documents),
    )
    latest_laps = deliveries.get_latest_laps(cast_laps(documents), "doc_id")
    laps = latest_laps.selectExpr(
        *RACE_KEYS, *LAP_COLUMNS, "bigint(NULL) AS msg_offset", "'kept' AS origin"
    )
    table.upsert(laps, version=str(-(2**63)))
