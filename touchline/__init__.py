"""Touchline: Spark jobs that turn stored football pages and injury reports into datasets."""

__version__ = "0.2.0"
