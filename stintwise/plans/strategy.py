"""Race strategy jobs: stint, tyre degradation and pit stop analysis."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators import degradation, pits, stints
from stintwise.operators.distributions import compute_boxplot_stats
from stintwise.operators.planning import compute_optimal_stop_plans
from stintwise.plans.messages import open_lap_topic
from stintwise.runtime import checkpoint, run_concurrently
from stintwise.schema import RACE_KEYS, REQUIRED_COLUMNS, TYRE_SET_KEYS
from stintwise.sources.batches import KeyedTable
from stintwise.sources.output import Output
from stintwise.sources.store import read_stored_laps
from stintwise.sources.tables import Tables
from stintwise.streaming.live_tables import start_stint_totals
from stintwise.streaming.runner import StreamRunner

__all__ = [
    "stint_analysis",
    "refresh_stint_analysis",
    "stint_first_last",
    "box_stint_length_by_compound",
    "box_degradation_by_compound",
    "tyre_degradation",
    "lap_degradation_rate",
    "degradation_by_circuit",
    "tyre_strategies",
    "pit_performance",
    "pit_stop_durations",
    "fastest_pit_drivers",
    "pit_stop_plan",
]


def write_strategy_report(laps: DataFrame, output: Output) -> DataFrame:
    """Write pit statistics, stint lengths per compound and the stint CSV for typed `laps`; return the stint table."""
    stint_table = checkpoint(stints.build_stint_table(stints.stint_totals(laps)))
    run_concurrently(
        laps.sparkSession,
        lambda: output.csv("strategy/stints_csv", stint_table, TYRE_SET_KEYS),
        lambda: output.write(
            "strategy/stint_length_by_compound",
            _compute_stint_length_boxplots(stint_table),
        ),
        lambda: output.write(
            "strategy/pit_performance", pits.compute_same_lap_pit_stats(laps)
        ),
    )
    return stint_table


def compute_degradation_boxplots(degradation_by_stint: DataFrame) -> DataFrame:
    """Compute box-plot statistics of time lost per lap by compound from `compute_first_to_last_degradation` output."""
    return compute_boxplot_stats(
        degradation_by_stint, "compound", "degradation_per_lap", count_name="stints"
    )


def stint_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None
) -> DataFrame:
    """Summarise each tyre stint and save the table as CSV, along with pit and stint length statistics."""
    laps = read_stored_laps(
        Tables(spark, data_dir), store, REQUIRED_COLUMNS["pit_strategy"]
    )
    return write_strategy_report(laps, Output(spark, output_dir))


def refresh_stint_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None
) -> DataFrame:
    """Incrementally update the saved stint table with new topic laps, rewriting only the affected stints.

    The first run seeds the table from the store. Each run then adds unprocessed messages, regardless
    of arrival order. Retrying an interrupted load does not double-count laps.
    """
    output = Output(spark, output_dir)
    messages = open_lap_topic(spark, data_dir, topic).stream()
    table = KeyedTable(spark, output.path("strategy/stint_totals"), TYRE_SET_KEYS)
    if not table.exists():
        table.upsert(
            stints.stint_totals(Tables(spark, data_dir).laps()).selectExpr(
                "*", "false AS refreshed"
            )
        )
    start_stint_totals(
        messages, table, StreamRunner(output.path("progress/stint_totals"))
    ).awaitTermination()
    stint_table = stints.build_stint_table(table.read())
    return stint_table.select(*stint_table.drop("refreshed").columns, "refreshed")


def stint_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and last lap times of each stint as a simple measure of tyre degradation."""
    return stints.compute_first_to_last_degradation(Tables(spark, data_dir).laps())


def box_stint_length_by_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of stint length by compound."""
    return _compute_stint_length_boxplots(
        stints.build_stint_table(stints.stint_totals(Tables(spark, data_dir).laps()))
    )


def box_degradation_by_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of time lost per lap over a stint, by compound."""
    return compute_degradation_boxplots(stint_first_last(spark, data_dir))


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stint's degradation rate, in seconds lost per lap of tyre age."""
    return degradation.stint_degradation(Tables(spark, data_dir).laps())


def lap_degradation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lap its stint's degradation rate, falling back to the compound mean and then a small default."""
    laps_with_rates = degradation.with_degradation_rate(Tables(spark, data_dir).laps())
    return laps_with_rates.select(
        "doc_id", *RACE_KEYS, "degradation_rate", "rate_source"
    )


def degradation_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate degradation rates by circuit and compound across all races."""
    tables = Tables(spark, data_dir)
    return degradation.circuit_degradation(tables.laps(), tables["races"])


def tyre_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise race results by circuit and compound sequence."""
    tables = Tables(spark, data_dir)
    return stints.compute_strategy_outcomes(
        tables.laps(), tables["races"], tables["race_results"]
    )


def pit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-driver pit statistics from laps that have both a pit entry and a pit exit time."""
    return pits.compute_same_lap_pit_stats(Tables(spark, data_dir).laps())


def pit_stop_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pit stop durations by matching each entry to its exit, which is usually recorded on the next lap."""
    return pits.pit_stops(Tables(spark, data_dir).laps())


def fastest_pit_drivers(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the drivers with the fastest average pit stops in each season."""
    return pits.rank_pit_drivers_by_season(
        pit_stop_durations(spark, data_dir), Tables(spark, data_dir)["races"], places
    )


def pit_stop_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stop count that minimises time lost per circuit and distance, given measured tyre wear and pit time."""
    degradation_rates, pit_stops = run_concurrently(
        spark,
        lambda: degradation_by_circuit(spark, data_dir),
        lambda: pit_stop_durations(spark, data_dir),
    )
    return compute_optimal_stop_plans(
        degradation_rates, pit_stops, Tables(spark, data_dir)["races"]
    )


def _compute_stint_length_boxplots(stint_table: DataFrame) -> DataFrame:
    return compute_boxplot_stats(
        stint_table, "compound", "stint_length", count_name="stints"
    )
