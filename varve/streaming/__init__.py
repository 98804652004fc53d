"""Structured Streaming versions of the batch loads, which process micro-batches on arrival without a scheduler."""
