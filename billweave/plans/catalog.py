"""Look up plans and their reference SQL queries by name."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from billweave.plans import (
    exports,
    extracts,
    invoice_reports,
    models,
    pages,
    reconciliation,
    steps,
    storage_steps,
    streams,
    usage_reports,
    usage_table,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reconciliation,
    extracts,
    pages,
    usage_table,
    exports,
    streams,
    invoice_reports,
    usage_reports,
    models,
    storage_steps,
    steps,
)


def all_plans() -> dict[str, Plan]:
    """Return all plans keyed by name. Every public function defined in a plan module is a plan."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statement(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or ``None`` if it has none."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)
