"""Validate, clean and enrich customer tables with Apache Spark."""

__version__ = "0.1.0"
