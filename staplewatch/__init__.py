"""Staple food price analytics on Spark: feeds, marts, quality checks, trends and forecasts."""

__version__ = "0.1.0"
