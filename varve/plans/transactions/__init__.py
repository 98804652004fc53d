"""Loads, merges and load audits for the staged transactions table."""
