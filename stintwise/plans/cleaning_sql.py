"""DuckDB reference queries for the cleaning jobs."""

from collections.abc import Sequence

from stintwise.plans.common_sql import STORED_LAPS, compute_group_mode, number
from stintwise.plans.strategy_sql import LAP_RATES, filter_below_cutoff
from stintwise.schema import SECTOR_TIMES


def impute_laps(
    numbers: Sequence[str] = (), texts: Sequence[str] = (), flags: Sequence[str] = ()
) -> str:
    """Build SQL that imputes the given columns of the stored laps per race and counts imputed values in `filled`."""
    fill_exprs = {
        c: f"(SELECT median(other.{c}) FROM typed other WHERE other.race_id = lap.race_id)"
        for c in numbers
    }
    fill_exprs |= {c: f"coalesce({c}_mode.{c}, 'Unknown')" for c in texts} | {
        c: f"{c}_mode.{c}" for c in flags
    }
    mode_joins = " ".join(
        f"LEFT JOIN ({compute_group_mode('FROM lap_docs', 'race_id', c)}) {c}_mode USING (race_id)"
        for c in [*texts, *flags]
    )
    replacements = ", ".join(
        f"coalesce(lap.{c}, {fill}) AS {c}" for c, fill in fill_exprs.items()
    )
    imputed_count = " + ".join(
        f"(lap.{c} IS NULL AND {fill} IS NOT NULL)::INT"
        for c, fill in fill_exprs.items()
    )
    return f"""
        WITH typed AS ({STORED_LAPS})
        SELECT lap.* REPLACE ({replacements}), {imputed_count} AS filled FROM typed lap {mode_joins}"""


def with_team_and_ranks(source_sql: str) -> str:
    """Build SQL that sets the current team and adds team and driver ranks to the rows of `source_sql`."""
    return f"""
        SELECT own.* REPLACE (coalesce(drivers.team, own.team, 'Unknown') AS team),
               team_rank AS team_performance, coalesce(driver_rank, 10) AS driver_performance, last_5_races
        FROM ({source_sql}) own LEFT JOIN drivers ON drivers.driver = own.driver
        LEFT JOIN teams ON teams.team = coalesce(drivers.team, own.team, 'Unknown')"""


SECTOR_RATIO_EXPRS = ", ".join(
    f"sector{n}_time / nullif(lap_time, 0) AS sector{n}_ratio" for n in (1, 2, 3)
)

_SECTOR_FEATURES = f"""
    distance / nullif(lap_time, 0) AS avg_speed, {SECTOR_RATIO_EXPRS},
    list_stddev_samp([sector1_time, sector2_time, sector3_time]) AS sector_consistency"""

_STINT_FEATURES = ", ".join(
    f"CASE WHEN driver IS NOT NULL AND stint IS NOT NULL THEN {aggregate} OVER (PARTITION BY race_id, driver, stint) END"
    f" AS {name}"
    for name, aggregate in {
        "stint_laps": "count(lap_number)",
        "stint_avg_lap_time": "avg(lap_time)",
        "stint_lap_time_std": "stddev_samp(lap_time)",
        "stint_best_lap": "min(lap_time)",
    }.items()
)

_IMPUTED_COLUMNS = [
    "lap_number",
    "lap_time",
    "stint",
    *SECTOR_TIMES,
    "tyre_life",
    "track_position",
    "distance",
]
_COERCED_COLUMNS = [
    "lap_number",
    "lap_time",
    *SECTOR_TIMES,
    "distance",
    "pit_out_time",
    "pit_in_time",
]
_COERCED_COLUMNS += ["stint", "tyre_life", "track_position"]

CLEAN_LAPS = f"""
    SELECT doc_id, race_id, driver, team, compound, lap_number, stint, tyre_life, lap_time, pit_in_time,
           {_SECTOR_FEATURES}, {_STINT_FEATURES}, degradation_rate, team_performance, driver_performance
    FROM ({with_team_and_ranks(impute_laps(_IMPUTED_COLUMNS, ["driver", "team", "compound"]))})
    JOIN ({LAP_RATES}) USING (doc_id, race_id)"""

_COERCED_VALUES = ", ".join(f"{number('doc.' + c)} AS {c}" for c in _COERCED_COLUMNS)
_UNPARSEABLE_COUNT = " + ".join(
    f"(trim(coalesce(doc.{c}, ''), ' ') <> '' AND {number('doc.' + c)} IS NULL)::INT"
    for c in _COERCED_COLUMNS
)

COERCED_NUMBERS = f"SELECT doc_id, {_COERCED_VALUES}, {_UNPARSEABLE_COUNT} AS unreadable FROM lap_docs doc"

PARSED_CLOCKS = r"""
    SELECT doc_id,
           try_cast(part.d AS DOUBLE) * 86400 + try_cast(part.h AS INT) * 3600 + try_cast(part.m AS INT) * 60
               + try_cast(part.s AS DOUBLE) AS session_seconds,
           CASE WHEN regexp_full_match(lap_start_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(lap_start_date AS TIMESTAMP) END AS started_at
    FROM (SELECT *, regexp_extract(session_time, '^(\d+) days (\d\d):(\d\d):(\d\d(?:\.\d{1,6})?)$',
                                   ['d', 'h', 'm', 's']) AS part
          FROM lap_docs)"""

MEDIAN_IMPUTED_LAPS = f"SELECT doc_id, race_id, {', '.join(_IMPUTED_COLUMNS)}, filled FROM ({impute_laps(_IMPUTED_COLUMNS)})"

MODE_IMPUTED_LAPS = f"""
    SELECT doc_id, race_id, driver, team, compound, track_status, fresh_tyre, filled
    FROM ({impute_laps(texts=["driver", "team", "compound", "track_status"], flags=["fresh_tyre"])})"""

TEAMS_AND_RANKS = f"""
    SELECT doc_id, driver, team, team_performance, driver_performance FROM ({with_team_and_ranks("FROM lap_docs")})"""

LAPS_WITH_TEAM_FORM = f"""
    SELECT doc_id, team, coalesce(list_count(last_5_races), 0)::INT AS races_counted,
           list_avg(last_5_races) AS team_recent_performance
    FROM ({with_team_and_ranks("FROM lap_docs")})"""

SECTOR_FEATURES = f"SELECT doc_id, {_SECTOR_FEATURES} FROM ({STORED_LAPS})"

STINT_FEATURES = f"SELECT doc_id, {_STINT_FEATURES} FROM ({STORED_LAPS})"

VALID_LAPS = f"""
    SELECT doc_id, race_id, driver, lap_time, cutoff, pit_in_time IS NOT NULL AS is_in_lap
    FROM ({filter_below_cutoff(STORED_LAPS)})"""
