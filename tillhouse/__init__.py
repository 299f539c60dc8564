"""Tillhouse: clean, load and report a restaurant chain's sales and expenses on Spark."""

__version__ = "0.1.0"
