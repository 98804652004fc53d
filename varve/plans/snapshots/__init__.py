"""Timestamp-based snapshots and analysis of the daily full extracts they are built from."""
