"""Job discovery, and lookup of the reference SQL that defines a job's expected output."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of all `jobs` modules by name. Each takes a session and a source directory."""
    modules = [
        import_module(f"starmart.{package.name}.jobs")
        for package in _find_job_packages()
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_plain_sql(name: str) -> bool:
    return name in _find_sql_files()


@cache
def plain_sql(name: str) -> str:
    """Return a DuckDB query over the source tables that produces the same rows as the named job.

    These queries are independent of the Spark code, which is tested against them. Within a file,
    `$other` expands to the query in `other.sql`.
    """
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{plain_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )


@cache
def _find_sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in _find_job_packages()
        for file in (package / "sql").iterdir()
    }


def _find_job_packages() -> list[Traversable]:
    packages = (
        entry
        for entry in resources.files("starmart").iterdir()
        if (entry / "jobs.py").is_file()
    )
    return sorted(packages, key=lambda package: package.name)
