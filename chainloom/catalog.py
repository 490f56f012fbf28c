"""Discover the jobs that run on a data directory and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "streaming", "analytics", "graph", "learning")


def discover_jobs() -> dict[str, Job]:
    """Find every public function that takes ``(spark, data_dir)`` and returns a DataFrame."""
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= dict(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
