"""Lap deduplication, reconciliation and gap detection.

Laps are delivered at least once, and a later record may correct an earlier one. The lap key is
race, driver and lap number; a row with an incomplete key cannot be matched to a lap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lag, max_by

from stintwise.functions.numbers import parse_number
from stintwise.operators.groups import newest
from stintwise.operators.lookup import attach
from stintwise.schema import CAR_KEYS, LAP_KEYS, RACE_KEYS, STINT_KEYS

HAS_LAP_KEY = "driver IS NOT NULL AND lap_number IS NOT NULL"
# Higher lap numbers are treated as feed errors rather than as a million missing laps.
MAX_LAP_NUMBER = 1_000_000
# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def get_latest_laps(
    laps: DataFrame, version_column: str, *aggregates: Column
) -> DataFrame:
    """Deduplicate laps, keeping the record with the highest `version_column`, including its null values."""
    return newest(laps.filter(HAS_LAP_KEY), LAP_KEYS, version_column, *aggregates)


def find_documents_missing_keys(documents: DataFrame) -> DataFrame:
    """Return documents with an incomplete lap key, preserving their raw values so that they can be repaired."""
    return documents.filter(isnull("driver") | parse_number("lap_number").isNull())


def build_duplicate_report(laps: DataFrame) -> DataFrame:
    """Count the duplicated laps and the laps with conflicting lap times in each race."""
    is_conflict = (
        "min(lap_time) <> max(lap_time) OR count(lap_time) NOT IN (0, count(*))"
    )
    per_lap = laps.groupBy(*LAP_KEYS).agg(
        count("*").alias("copies"), expr(is_conflict).alias("is_conflict")
    )
    return (
        per_lap.withColumn("is_lap", expr(HAS_LAP_KEY))
        .groupBy(*RACE_KEYS)
        .agg(
            expr("sum(copies) AS documents"),
            expr("sum(IF(is_lap, 0, copies)) AS keyless"),
            expr("count_if(is_lap) AS laps"),
            expr("count_if(is_lap AND copies > 1) AS repeated_laps"),
            expr("sum(IF(is_lap, copies - 1, 0)) AS surplus"),
            expr("count_if(is_lap AND is_conflict) AS conflicting_laps"),
        )
    )


def reconcile_laps(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the latest sent and latest stored version of each lap, and record the result in `status`."""
    # A single aggregation over the union replaces two deduplications and an outer join.
    combined = sent.select(*LAP_KEYS, "msg_offset", "lap_time").unionByName(
        stored.select(*LAP_KEYS, "doc_id", "lap_time"), allowMissingColumns=True
    )
    latest_versions = (
        combined.filter(HAS_LAP_KEY)
        .groupBy(*LAP_KEYS)
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            F.max("doc_id").alias("doc_id"),
            max_by("lap_time", "msg_offset").alias("sent_lap_time"),
            max_by("lap_time", "doc_id").alias("stored_lap_time"),
        )
    )
    status = """CASE WHEN doc_id IS NULL THEN 'only_in_topic'
                     WHEN msg_offset IS NULL THEN 'only_in_store'
                     WHEN sent_lap_time <=> stored_lap_time THEN 'matching'
                     ELSE 'differing' END"""
    return latest_versions.withColumn("status", expr(status))


def count_laps_by_status(reconciled: DataFrame) -> DataFrame:
    """Count the laps in each `reconcile_laps` status per race."""
    statuses = ["only_in_topic", "only_in_store", "matching", "differing"]
    return reconciled.groupBy(*RACE_KEYS).agg(
        *(expr(f"count_if(status = '{s}') AS {s}") for s in statuses)
    )


def find_missing_lap_ranges(laps: DataFrame) -> DataFrame:
    """Return each car's ranges of missing lap numbers between lap 1 and its highest lap number."""
    valid_laps = laps.filter(
        f"driver IS NOT NULL AND lap_number BETWEEN 1 AND {MAX_LAP_NUMBER} AND lap_number % 1 = 0"
    )
    # Deduplicating limits each car's window partition to MAX_LAP_NUMBER rows.
    distinct_laps = valid_laps.selectExpr(
        *CAR_KEYS, "bigint(lap_number) AS lap"
    ).distinct()
    previous_lap = lag("lap", default=0).over(
        Window.partitionBy(*CAR_KEYS).orderBy("lap")
    )
    return (
        distinct_laps.withColumn("previous", previous_lap)
        .filter("lap - previous > 1")
        .selectExpr(
            *CAR_KEYS,
            "previous + 1 AS first_missing",
            "lap - 1 AS last_missing",
            "lap - previous - 1 AS missing_laps",
        )
    )


def estimate_distinct_counts(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Return the exact document count and approximate distinct counts of laps, stints and drivers per season."""

    def approx_distinct(columns: list[str]) -> Column:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        key_hash = f"IF({all_not_null}, xxhash64({', '.join(columns)}), NULL)"
        return expr(
            f"hll_sketch_estimate(hll_sketch_agg({key_hash}, {_HLL_LG_CONFIG_K}))"
        )

    return (
        attach(laps, races.select(*RACE_KEYS, "season"), RACE_KEYS, "inner")
        .groupBy("season")
        .agg(
            count("*").alias("documents"),
            approx_distinct(LAP_KEYS).alias("distinct_laps"),
            approx_distinct(STINT_KEYS).alias("distinct_stints"),
            approx_distinct(["driver"]).alias("distinct_drivers"),
        )
    )
