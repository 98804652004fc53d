"""Data sources and sinks: files, catalog tables and relational databases."""
