"""Prepare hourly building energy data, train models on it and score new meter-hours on Spark."""

__version__ = "0.1.0"
