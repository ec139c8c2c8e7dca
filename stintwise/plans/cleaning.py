"""Jobs that build the cleaned lap table or run a single cleaning step."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.cleaning import clean, with_sector_features
from stintwise.operators.conversion import coerce_numbers, cast_laps, with_parsed_clocks
from stintwise.operators.cutoff import estimate_cutoffs, filter_representative_laps
from stintwise.operators.imputation import fill_gaps
from stintwise.operators.stints import STINT_FEATURES, with_stint_features
from stintwise.operators.teams import with_team_and_ranks, with_team_form
from stintwise.runtime import repartition_small_scan
from stintwise.schema import CAR_KEYS, RACE_KEYS, SECTOR_RATIOS, SECTOR_TIMES
from stintwise.sources.output import Output, scratch_table
from stintwise.sources.store import open_store
from stintwise.sources.tables import Tables
from stintwise.validation import require_laps

__all__ = [
    "clean_laps",
    "coerce_lap_numbers",
    "parse_lap_clocks",
    "impute_median",
    "approx_impute_median",
    "impute_mode",
    "assign_teams_and_ranks",
    "attach_team_form",
    "lap_sector_features",
    "stint_features",
    "valid_laps",
    "approx_fast_lap_cutoff",
]

_SECTOR_FEATURES = ["avg_speed", *SECTOR_RATIOS, "sector_consistency"]
_RANK_COLUMNS = ["team_performance", "driver_performance"]


def write_clean_laps(laps: DataFrame, tables: Tables, output: Output) -> DataFrame:
    """Clean typed `laps`, then write and return the table with all lap fields and derived columns."""
    return output.table("clean_laps", clean(laps, tables["drivers"], tables["teams"]))


def clean_laps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Build the model input table: cast types, impute nulls, and add team, sector, stint and tyre features.

    If the store lacks distance or sector times, the dependent features are omitted from the table and returned as null.
    """
    tables = Tables(spark, data_dir)
    documents = open_store(spark, store or tables.path("lap_docs")).read(
        optional=["distance", *SECTOR_TIMES]
    )
    # Read and parse the store once, so each later pass reads only the typed columns it needs.
    with scratch_table(
        cast_laps(repartition_small_scan(require_laps(documents)))
    ) as laps:
        cleaned = write_clean_laps(laps, tables, Output(spark, output_dir))
    lap_columns = [
        "team",
        "compound",
        "lap_number",
        "stint",
        "tyre_life",
        "lap_time",
        "pit_in_time",
    ]
    sector_exprs = [
        c if c in cleaned.columns else f"double(NULL) AS {c}" for c in _SECTOR_FEATURES
    ]
    return cleaned.selectExpr(
        "doc_id",
        *CAR_KEYS,
        *lap_columns,
        *sector_exprs,
        *STINT_FEATURES,
        "degradation_rate",
        *_RANK_COLUMNS,
    )


def coerce_lap_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns used by the analyses from stored strings, and count unparseable values."""
    columns = [
        "lap_number",
        "lap_time",
        *SECTOR_TIMES,
        "distance",
        "pit_out_time",
        "pit_in_time",
    ]
    columns += ["stint", "tyre_life", "track_position"]
    return coerce_numbers(
        Tables(spark, data_dir)["lap_docs"].select("doc_id", *columns), columns
    )


def parse_lap_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's session time into seconds and its lap start into a timestamp."""
    return with_parsed_clocks(Tables(spark, data_dir)["lap_docs"]).select(
        "doc_id", "session_seconds", "started_at"
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the exact per-race median."""
    columns = [
        "lap_number",
        "lap_time",
        "stint",
        *SECTOR_TIMES,
        "tyre_life",
        "track_position",
        "distance",
    ]
    return fill_gaps(
        Tables(spark, data_dir).laps().select("doc_id", *RACE_KEYS, *columns)
    )


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing times and tyre ages with an approximate median, which saves one pass over the data."""
    columns = ["lap_time", *SECTOR_TIMES, "tyre_life"]
    return fill_gaps(
        Tables(spark, data_dir).laps().select("doc_id", *RACE_KEYS, *columns),
        exact=False,
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing string and boolean values with the per-race mode."""
    columns = ["driver", "team", "compound", "track_status", "fresh_tyre"]
    return fill_gaps(
        Tables(spark, data_dir)["lap_docs"].select("doc_id", *RACE_KEYS, *columns)
    )


def assign_teams_and_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap with its driver's current team and the team and driver ranks."""
    tables = Tables(spark, data_dir)
    laps_with_ranks = with_team_and_ranks(
        tables["lap_docs"], tables["drivers"], tables["teams"]
    )
    return laps_with_ranks.select("doc_id", "driver", "team", *_RANK_COLUMNS)


def attach_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap with the mean of its team's recent finishing positions."""
    tables = Tables(spark, data_dir)
    laps_with_form = with_team_form(
        tables["lap_docs"], tables["drivers"], tables["teams"]
    )
    return laps_with_form.select(
        "doc_id", "team", "races_counted", "team_recent_performance"
    )


def lap_sector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lap's average speed, sector ratios and sector consistency, without imputation."""
    return with_sector_features(Tables(spark, data_dir).laps()).select(
        "doc_id", *_SECTOR_FEATURES
    )


def stint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap with its stint's lap count and lap time statistics, without imputation."""
    return with_stint_features(Tables(spark, data_dir).laps()).select(
        "doc_id", *STINT_FEATURES
    )


def valid_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timed laps, excluding the slowest 5% of each race and flagging laps that enter the pits."""
    representative_laps = filter_representative_laps(Tables(spark, data_dir).laps())
    return representative_laps.selectExpr(
        "doc_id",
        *CAR_KEYS,
        "lap_time",
        "cutoff",
        "pit_in_time IS NOT NULL AS is_in_lap",
    )


def approx_fast_lap_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each race's slow-lap cutoff with a quantile sketch, and summarise the pace of the laps below it."""
    return estimate_cutoffs(Tables(spark, data_dir).laps())
