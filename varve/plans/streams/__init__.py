"""Streaming loads that replay the source tables in arrival order."""
