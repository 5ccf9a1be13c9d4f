"""Job discovery and reference SQL loading."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

JOB_PACKAGES = ("sectorloom.plans", "sectorloom.streaming")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. Each module lists its jobs in ``__all__``."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return jobs


def summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def load_reference_sql() -> dict[str, str]:
    """Load the equivalent DuckDB query over the input tables for each job that has one.

    In the SQL files, ``${name}`` expands to the statement in ``name.sql`` as a subquery.
    """
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", statements[name]
        )

    return {name: expand(name) for name in get_jobs() if name in statements}
