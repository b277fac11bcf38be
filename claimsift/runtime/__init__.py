"""Spark session and shared storage utilities."""
