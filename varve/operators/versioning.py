"""Configuration of the columns that identify and order versions in a history or snapshot table."""

from collections.abc import Sequence


class VersioningSpec:
    """Column names for a versioned table: ``key`` identifies an entity and ``changed_at`` orders its versions.

    ``prefix`` is prepended to the metadata column names, for compatibility with an existing table that uses one.
    """

    def __init__(self, key: str | Sequence[str], changed_at: str, prefix: str = ""):
        self.key = (key,) if isinstance(key, str) else tuple(key)
        if not self.key:
            raise ValueError("a key needs at least one column")
        self.changed_at = changed_at
        self.version_key = (*self.key, changed_at)
        self.valid_from = f"{prefix}valid_from"
        self.valid_to = f"{prefix}valid_to"
        self.scd_id = f"{prefix}scd_id"
        self.dlet_flag = f"{prefix}dlet_flag"
        self.updated_at = f"{prefix}updated_at"
