"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

All operators follow these conventions:

* Texts are never truncated. Nulls are treated as empty strings, and invalid UTF-8 bytes are treated as
  U+FFFD.
* Operators that add columns preserve every input row, including duplicates. Output columns overwrite input columns
  with the same name; all other columns pass through unchanged, including nulls.
* Operators that return a new table read only the specified columns, so other columns cannot cause name collisions.
* Empty input produces an empty result with the usual schema.
"""
