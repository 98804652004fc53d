"""Errors that a job raises before modifying its target."""


class SchemaMismatch(ValueError):
    """The input is missing a declared column or has a column that is not in the target schema."""


class InvalidTarget(ValueError):
    """The target name or location refers to something that must not be written to."""
