"""Registry of jobs by name. A job is a public function in a package's `jobs` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from bassin.plans import trials

PACKAGES = (
    "sources",
    "ingestion",
    "models",
    "quality",
    "plans",
    "history",
    "analytics",
    "streaming",
    "learning",
)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    return _get_public_functions(import_module(f"bassin.{package}.jobs"))


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def get_trial_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs that require only `spark` and `data_dir`, plus the trial versions of the builds."""
    jobs = {
        name: job
        for name, job in get_all_jobs().items()
        if _get_required_parameters(job) == ["spark", "data_dir"]
    }
    return jobs | _get_public_functions(trials)


def _get_required_parameters(job: Callable) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param.name
        for param in parameters
        if param.default is param.empty and param.kind is not param.VAR_KEYWORD
    ]


def _get_public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
