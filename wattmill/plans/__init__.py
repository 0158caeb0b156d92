"""Batch jobs and reports on meters, buildings and weather, composed from the operators."""
