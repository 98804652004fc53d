"""Daily job execution and analysis of the log of manually triggered runs."""
