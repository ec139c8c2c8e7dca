"""Parse raw weather service responses and derive each race's weather and its lap time impact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from stintwise.functions.numbers import finite_or_null
from stintwise.functions.weather import DEFAULT_WEATHER, weather_impact_components
from stintwise.operators.json_objects import with_json_struct
from stintwise.operators.running import highest, with_running
from stintwise.schema import RACE_KEYS

# Columns that describe a race's weather and can be overridden manually.
CONDITION_COLUMNS = [
    "temperature",
    "humidity",
    "wind_speed",
    "precipitation",
    "weather_condition",
]

_REPORT_COLUMNS = ["report_id", "circuit", "observed_at"]
# `rain` and `weather` entries after the first are optional, so they are parsed as variants to accept any type.
_RESPONSE_FIELDS = [
    "main struct<temp: double, humidity: double, pressure: double>",
    "wind struct<speed: double>",
    "clouds struct<`all`: double>",
    "rain variant",
    "weather array<variant>",
]


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten and deduplicate reports. Failed or incomplete reports get defaults for all weather columns."""
    weather_exprs = [
        when(col("is_usable"), col(name)).otherwise(default).alias(name)
        for name, default in DEFAULT_WEATHER.items()
    ]
    return (
        _parse_reports(reports)
        .select(*_REPORT_COLUMNS, *weather_exprs, expr("NOT is_usable AS is_default"))
        .distinct()
    )


def get_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the conditions from successful, complete reports, including duplicates."""
    return (
        _parse_reports(reports.filter("http_status = 200"))
        .filter("is_usable")
        .select(*_REPORT_COLUMNS, *CONDITION_COLUMNS)
    )


def with_weather_impact(weather: DataFrame, circuits: DataFrame) -> DataFrame:
    """Add each condition's impact, the circuit's `sensitivity`, and `impact_per_lap` (total impact * sensitivity)."""
    components = weather_impact_components()
    sensitivities = circuits.selectExpr("circuit", "weather_sensitivity AS sensitivity")
    return (
        weather.withColumns(components)
        .join(sensitivities, "circuit", "left")
        .fillna({"sensitivity": 1.0})
        .withColumn("impact_per_lap", expr(f"({' + '.join(components)}) * sensitivity"))
    )


def get_weather_at_start(
    races: DataFrame, reports: DataFrame, overrides: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Return the weather conditions and `impact_per_lap` for each race.

    Manual overrides take precedence, then the circuit's latest valid report at or before the race start,
    then the defaults.
    """
    valid_reports = get_valid_reports(reports.join(circuits, "circuit", "semi"))
    cleaned_overrides = overrides.withColumns(
        {c: finite_or_null(c) for c in CONDITION_COLUMNS if c != "weather_condition"}
    )
    race_weather = (
        _with_latest_report(races, valid_reports)
        .join(cleaned_overrides, RACE_KEYS, "left")
        .select(
            *RACE_KEYS,
            "circuit",
            "report.report_id",
            *(
                coalesce(c, f"report.{c}", lit(DEFAULT_WEATHER[c])).alias(c)
                for c in CONDITION_COLUMNS
            ),
        )
    )
    return with_weather_impact(race_weather, circuits).select(
        *race_weather.columns, "impact_per_lap"
    )


def _parse_reports(reports: DataFrame) -> DataFrame:
    rain = "try_variant_get(answer.rain, '$.1h')"
    condition = "try_variant_get(get(answer.weather, 0), '$.main')"
    rain_mm = finite_or_null(
        f"IF(schema_of_variant({rain}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', double({rain}), NULL)"
    )
    weather_exprs = {
        "temperature": finite_or_null("answer.main.temp"),
        "humidity": finite_or_null("answer.main.humidity"),
        "pressure": finite_or_null("answer.main.pressure"),
        "wind_speed": finite_or_null("answer.wind.speed"),
        "clouds": finite_or_null("answer.clouds.`all`"),
        "precipitation": coalesce(rain_mm, lit(0.0)),
        "weather_condition": expr(
            f"IF(schema_of_variant({condition}) = 'STRING', string({condition}), NULL)"
        ),
    }
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in weather_exprs)
    parsed = with_json_struct(reports, "body", _RESPONSE_FIELDS, "answer").withColumns(
        weather_exprs
    )
    return parsed.selectExpr(
        *_REPORT_COLUMNS,
        *weather_exprs,
        f"http_status <=> 200 AND {is_complete} AS is_usable",
    )


def _with_latest_report(races: DataFrame, reports: DataFrame) -> DataFrame:
    """As-of join races to reports by unioning them into one timeline per circuit, avoiding a many-to-many join."""
    observations = reports.select(
        "circuit",
        col("observed_at").alias("moment"),
        "report_id",
        struct("observed_at", "report_id", *CONDITION_COLUMNS).alias("observation"),
    ).distinct()
    race_starts = races.selectExpr("circuit", "starts_at AS moment", *RACE_KEYS)
    timeline = observations.unionByName(race_starts, allowMissingColumns=True)
    # Nulls sort first: reports precede a race with the same timestamp, and undated races precede all reports.
    order = ["moment", *RACE_KEYS, "report_id"]
    return with_running(
        timeline, ["circuit"], order, report=highest("observation")
    ).filter("race_id IS NOT NULL")
