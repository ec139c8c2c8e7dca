"""Streaming queries that incrementally update tables from lap messages and weather reports.

No watermark is set, so late data is never dropped and the final table is independent of
batch sizes, arrival order and restarts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, max_by, window
from pyspark.sql.streaming import StreamingQuery

from stintwise.functions.clocks import parse_wall_time
from stintwise.ml.models import LAP_TIME_FOREST, LapModel, with_residual
from stintwise.operators.cleaning import with_sector_features
from stintwise.operators.cutoff import race_cutoffs
from stintwise.operators.degradation import DEGRADATION_COLUMNS, stint_slopes
from stintwise.operators.deliveries import HAS_LAP_KEY, get_latest_laps
from stintwise.operators.forecast import compute_car_averages, rank_by_average_lap_time
from stintwise.operators.groups import newest, value_counts, filter_not_null
from stintwise.operators.lookup import LookupTable, attach, in_races_of
from stintwise.operators.messages import extract_laps, find_invalid_or_keyless_messages
from stintwise.operators.pits import resolve_pit_exits
from stintwise.operators.stints import (
    merge_stint_totals,
    compute_stint_stats,
    stint_totals,
)
from stintwise.operators.teams import with_team_and_ranks
from stintwise.operators.weather import get_valid_reports, with_weather_impact
from stintwise.runtime import checkpoint, run_concurrently, repartition_small_scan
from stintwise.schema import (
    CAR_KEYS,
    LAP_KEYS,
    LAP_COLUMNS,
    PIT_TIMES,
    RACE_KEYS,
    SECTOR_RATIOS,
    SECTOR_TIMES,
    STINT_KEYS,
)
from stintwise.sources.batches import BatchFolder, KeyedTable
from stintwise.sources.tables import Tables
from stintwise.streaming.runner import StreamRunner

PACE_WINDOW = "5 minutes"


def start_deduplication(
    messages: DataFrame,
    quarantine: BatchFolder,
    table: KeyedTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Upsert the latest version of each lap. The table resolves conflicts by offset, so the query is stateless."""

    def upsert_batch(batch_df: DataFrame, batch_token: str) -> None:
        batch_df = repartition_small_scan(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(
                get_latest_laps(extract_laps(batch_df), "msg_offset"),
                version="msg_offset",
            ),
            lambda: quarantine.append(
                find_invalid_or_keyless_messages(batch_df), batch_token
            ),
        )

    return runner.on_new_rows(messages, upsert_batch)


def start_lap_merge(
    messages: DataFrame,
    quarantine: BatchFolder,
    table: KeyedTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Merge laps into a `table` seeded from the store, recording in `origin` whether each was in the store."""

    def merge_batch(batch_df: DataFrame, batch_token: str) -> None:
        stored_laps = table.read(partial(in_races_of, batch_df)).filter(
            "origin != 'inserted'"
        )
        incoming_laps = get_latest_laps(
            extract_laps(repartition_small_scan(batch_df)), "msg_offset"
        )
        joined = incoming_laps.join(
            stored_laps.selectExpr(*LAP_KEYS, "'replaced' AS origin"), LAP_KEYS, "left"
        )
        laps = joined.selectExpr(
            *RACE_KEYS,
            *LAP_COLUMNS,
            "msg_offset",
            "coalesce(origin, 'inserted') AS origin",
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(laps, version="msg_offset", token=batch_token),
            lambda: quarantine.append(
                find_invalid_or_keyless_messages(batch_df), batch_token
            ),
        )

    return runner.on_new_rows(messages, merge_batch)


def start_stint_totals(
    messages: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Add each lap to its tyre set's totals exactly once, and flag the updated rows as `refreshed`."""
    refreshed = lit(True).alias("refreshed")

    def update_totals(batch_df: DataFrame, batch_token: str) -> None:
        laps = extract_laps(
            repartition_small_scan(batch_df),
            ["driver", "stint", "compound", "lap_number", "lap_time"],
        )
        _merge_totals_idempotently(
            table,
            stint_totals(laps, refreshed),
            lambda df: merge_stint_totals(df, refreshed),
            batch_token,
        )

    return runner.on_new_rows(messages, update_totals)


def start_enrichment(
    messages: DataFrame, tables: Tables, folder: BatchFolder, runner: StreamRunner
) -> StreamingQuery:
    """Append each lap enriched with its circuit, current team, ranks and sector ratios.

    The race, driver and team tables are reloaded for each batch, so a running query picks up newly added races.
    """
    rank_columns = ["team_performance", "driver_performance"]
    columns = [
        "msg_offset",
        *RACE_KEYS,
        "circuit",
        "driver",
        "team",
        *rank_columns,
        "lap_number",
        "lap_time",
        *SECTOR_RATIOS,
    ]

    def enrich_batch(batch_df: DataFrame, batch_token: str) -> None:
        laps = extract_laps(
            repartition_small_scan(batch_df),
            ["driver", "team", "lap_number", "lap_time", *SECTOR_TIMES],
        )
        laps_with_circuit = attach(
            laps,
            in_races_of(batch_df, tables["races"]).select(*RACE_KEYS, "circuit"),
            RACE_KEYS,
        )
        enriched = with_team_and_ranks(
            with_sector_features(laps_with_circuit), tables["drivers"], tables["teams"]
        )
        folder.append(enriched.select(*columns), batch_token)

    return runner.on_new_rows(messages, enrich_batch)


def start_scoring(
    messages: DataFrame, model: LapModel, folder: BatchFolder, runner: StreamRunner
) -> StreamingQuery:
    """Append each lap with its predicted lap time and residual from a fitted random forest."""

    def score_batch(batch_df: DataFrame, batch_token: str) -> None:
        laps = extract_laps(
            repartition_small_scan(batch_df), [*LAP_TIME_FOREST.features, "lap_time"]
        )
        folder.append(with_residual(laps, model), batch_token)

    return runner.on_new_rows(messages, score_batch)


def start_stint_statistics(
    messages: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each stint's lap count, last lap number and lap time statistics (mean, spread and best)."""
    laps = extract_laps(messages, ["driver", "stint", "lap_number", "lap_time"])
    return runner.on_updates(
        compute_stint_stats(laps, F.max("lap_number").alias("last_lap_number")),
        table.upsert,
    )


def start_pace_windows(
    messages: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Aggregate each race's pace over tumbling windows on lap start time."""
    laps = extract_laps(messages, ["lap_start_date", "lap_time"])
    windows = laps.groupBy(
        *RACE_KEYS, window(parse_wall_time("lap_start_date"), PACE_WINDOW)
    ).agg(
        count("*").alias("laps"),
        count("lap_time").alias("timed_laps"),
        avg("lap_time").alias("avg_lap_time"),
        F.min("lap_time").alias("best_lap_time"),
    )
    window_stats = windows.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
    return runner.on_updates(window_stats, table.upsert)


def start_pit_stops(
    messages: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the pit stops whose entry and exit have both arrived. A corrected lap can retract a stop.

    A stop spans the boundary between two laps. The state store holds one small row per boundary, built
    from the latest versions of the preceding and following laps, which may arrive in either order.
    """
    laps = extract_laps(messages, ["driver", "lap_number", *PIT_TIMES]).filter(
        HAS_LAP_KEY
    )
    boundary_events = laps.selectExpr(
        "*",
        """stack(2, lap_number + 1, msg_offset, NULL,
                    lap_number, NULL, msg_offset) AS (next_lap, entry_version, exit_version)""",
    )
    lap_boundaries = boundary_events.groupBy(*CAR_KEYS, "next_lap").agg(
        *(
            max_by(column, "entry_version").alias(column)
            for column in ("lap_number", *PIT_TIMES)
        ),
        max_by("pit_out_time", "exit_version").alias("next_pit_out_time"),
        expr(
            "bool_or(entry_version IS NOT NULL AND pit_in_time IS NOT NULL) AS was_ever_entry"
        ),
    )
    pit_stops = resolve_pit_exits(lap_boundaries.filter("was_ever_entry"))
    return runner.on_updates(
        pit_stops, lambda updates: table.upsert(updates, removed="duration IS NULL")
    )


def start_race_order(
    messages: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each race's ranking by average lap time, re-ranking only the races affected by a batch."""

    def update_rankings(updates: DataFrame) -> None:
        cars = checkpoint(updates)
        if table.exists():
            unchanged_cars = table.read(partial(in_races_of, cars)).join(
                cars, CAR_KEYS, "anti"
            )
            cars = unchanged_cars.select(*cars.columns).unionByName(cars)
        table.upsert(rank_by_average_lap_time(cars))

    averages = compute_car_averages(
        extract_laps(messages, ["driver", "lap_number", "lap_time"])
    )
    return runner.on_updates(
        averages.select(*CAR_KEYS, "avg_lap_time", "laps_completed"), update_rankings
    )


def start_tyre_degradation(
    messages: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each stint's degradation rate.

    New laps shift their race's cutoff, so they can also affect other stints. The required lap columns,
    lap time counts and cutoffs are stored in state tables under the checkpoint location.
    Only stints with a new lap, or with a lap between the old and new cutoffs, are recomputed.
    """
    spark = messages.sparkSession
    history_table = KeyedTable(
        spark,
        f"{runner.progress}/laps",
        [*RACE_KEYS, "lap_time", "driver", "stint", "msg_offset"],
    )
    counts_table = KeyedTable(
        spark, f"{runner.progress}/lap_time_counts", [*RACE_KEYS, "lap_time"]
    )
    cutoffs_table = KeyedTable(spark, f"{runner.progress}/cutoffs", RACE_KEYS)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*counts_table.keys).agg(
            F.sum("occurrences").alias("occurrences")
        )

    def update_degradation(batch_df: DataFrame, batch_token: str) -> None:
        laps = checkpoint(
            extract_laps(repartition_small_scan(batch_df), DEGRADATION_COLUMNS).filter(
                "lap_time IS NOT NULL"
            )
        )
        valid_laps = filter_not_null(laps, [*STINT_KEYS, "tyre_life"]).filter(
            "pit_in_time IS NULL"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: history_table.upsert(valid_laps, token=batch_token),
            lambda: _merge_totals_idempotently(
                counts_table,
                value_counts(laps, RACE_KEYS, "lap_time"),
                sum_counts,
                batch_token,
            ),
        )
        filter_batch_races = partial(
            in_races_of, checkpoint(laps.select(*RACE_KEYS).distinct())
        )
        cutoffs = LookupTable(
            race_cutoffs(counts_table.read(filter_batch_races), weight="occurrences"),
            RACE_KEYS,
        )

        affected_stints = valid_laps.select(*STINT_KEYS)
        if cutoffs_table.exists():
            cutoff_changes = cutoffs.table.join(
                cutoffs_table.read(filter_batch_races).toDF(*RACE_KEYS, "earlier"),
                RACE_KEYS,
            )
            crossed_cutoff = "(lap_time < cutoff) != (lap_time < earlier)"
            reclassified_laps = history_table.read(
                lambda df: attach(
                    filter_batch_races(df), cutoff_changes, RACE_KEYS, "inner"
                ).filter(crossed_cutoff)
            )
            affected_stints = affected_stints.union(
                reclassified_laps.select(*STINT_KEYS)
            )
        affected_laps = history_table.read(
            lambda df: attach(
                filter_batch_races(df), affected_stints.distinct(), STINT_KEYS, "semi"
            )
        )
        table.upsert(
            stint_slopes(cutoffs.attach(affected_laps)),
            removed="degradation_rate IS NULL",
            token=batch_token,
        )
        # Write the cutoffs last: a batch replayed after a restart must still see the previous values.
        cutoffs_table.upsert(cutoffs.table, token=batch_token)

    return runner.on_new_rows(messages, update_degradation)


def start_circuit_weather(
    reports: DataFrame, circuits: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each circuit's latest valid weather report and its impact per lap."""
    latest = newest(
        get_valid_reports(reports), ["circuit"], "struct(observed_at, report_id)"
    )
    return runner.on_updates(
        latest,
        lambda updates: table.upsert(
            with_weather_impact(updates, circuits).select(
                *latest.columns, "impact_per_lap"
            )
        ),
    )


def _merge_totals_idempotently(
    table: KeyedTable,
    totals: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_token: str,
) -> None:
    """Merge a batch's `totals` into the table by key using `merge_fn`, unless the batch was already applied."""
    if table.exists():
        batch_totals = checkpoint(totals)
        existing_totals = table.read(
            lambda df: in_races_of(batch_totals, df).join(
                batch_totals, table.keys, "semi"
            )
        )
        totals = merge_fn(existing_totals.unionByName(batch_totals))
    table.upsert(totals, token=batch_token)
