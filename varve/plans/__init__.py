"""End-to-end jobs over the account and transaction tables.

Each plan is a function of ``(spark, data_dir)`` that reads the tables from a directory of Parquet files and
returns a DataFrame. Plans that write tables use a fresh scratch lake, so running one never touches
production data; to persist the tables, run the same loads with your own ``Lake``.

Where a plan can be expressed in SQL, NAME.sql next to the code holds an equivalent DuckDB reference query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path


def all_plans() -> dict[str, Callable]:
    """Return every plan in this package, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(plan: Callable) -> str | None:
    """Return the DuckDB query equivalent to ``plan``, if any. The query reads from views named after the tables."""
    path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
