"""Football league analytics on Spark: cleaning, standings, streaks, a warehouse and forecasts."""

__version__ = "0.1.0"
