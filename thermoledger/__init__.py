"""Weather-station readings on Spark: validation, a live view and a history with validity intervals."""

__version__ = "0.1.0"
