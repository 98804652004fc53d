"""Incremental loads, SCD Type 2 history tables and snapshots for Apache Spark."""

__version__ = "0.2.0"
