"""Lap-timing analytics on Spark: ingestion, cleaning, tyre and pace analysis, models and forecasts."""

__version__ = "0.1.0"
