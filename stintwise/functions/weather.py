"""Estimate the impact of weather on lap time."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit

# Defaults for when no usable weather report exists. Units, in order: degrees Celsius, %, hPa, m/s, %, mm per hour.
DEFAULT_WEATHER = {
    "temperature": 20.0,
    "humidity": 60.0,
    "pressure": 1013.0,
    "wind_speed": 10.0,
    "clouds": 0.0,
    "precipitation": 0.0,
    "weather_condition": "Clear",
}

# Thresholds for each condition, and the penalty in seconds per lap for each unit beyond the threshold.
COLD_BELOW, SECONDS_PER_COLD_DEGREE = 10.0, 0.02
HOT_ABOVE, SECONDS_PER_HOT_DEGREE = 30.0, 0.015
SECONDS_PER_RAIN_MM, MAX_RAIN_SECONDS = 10.0, 15.0
SECONDS_PER_WIND_MPS = 0.03
HUMID_ABOVE = 80.0
SECONDS_PER_HUMID_PERCENT = 0.01


def _clamp_non_negative(value: Column) -> Column:
    return greatest(value, lit(0.0))


def weather_impact_components() -> dict[str, Column]:
    """Return the penalties in seconds per lap for `temperature`, `precipitation`, `wind_speed` and `humidity`."""
    temperature = col("temperature")
    cold_impact = (
        _clamp_non_negative(COLD_BELOW - temperature) * SECONDS_PER_COLD_DEGREE
    )
    heat_impact = _clamp_non_negative(temperature - HOT_ABOVE) * SECONDS_PER_HOT_DEGREE
    rain_impact = _clamp_non_negative(col("precipitation")) * SECONDS_PER_RAIN_MM
    return {
        "temperature_impact": cold_impact + heat_impact,
        "rain_impact": least(rain_impact, lit(MAX_RAIN_SECONDS)),
        "wind_impact": col("wind_speed") * SECONDS_PER_WIND_MPS,
        "humidity_impact": _clamp_non_negative(col("humidity") - HUMID_ABOVE)
        * SECONDS_PER_HUMID_PERCENT,
    }
