"""Data transfer between databases, catalogs, files and the lake."""
