"""Job discovery and the reference SQL that defines each job's expected result."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from shopmart import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name, from ``JOBS`` in each module under ``plans`` and ``streaming``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job with default parameters, if one exists.

    The queries read the raw extracts through views of the same name. They are written for
    clarity rather than scale, and the tests validate each job against its query.
    """
    package = inspect.getmodule(job).__package__
    if (
        not package
        or not (sql_file := resources.files(package) / f"{job.__name__}.sql").is_file()
    ):
        return None
    if not package.startswith((plans.__name__, streaming.__name__)):
        return sql_file.read_text(encoding="utf-8")
    shared_sql = (resources.files(plans) / "shared_definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
