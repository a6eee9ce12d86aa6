"""Meter and energy-market analytics on Spark."""

__version__ = "0.2.0"
