"""Discover runnable jobs: public functions whose only required parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from curvewatch import models, plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member, module.__name__)
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")


def get_job_defaults(job: Job) -> dict[str, object]:
    """Return the job-specific parameters and their default values."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name].default
        for name in parameters
        if name not in ("spark", "data_dir", "output_dir")
    }


def bind_arguments(job: Job, overrides: Mapping[str, object]) -> dict[str, object]:
    """Merge overrides into the defaults, wrapping scalars for list parameters. Unknown names raise ``ValueError``."""
    arguments = get_job_defaults(job)
    for name, value in overrides.items():
        if name not in arguments:
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        wrap_in_list = isinstance(arguments[name], tuple) and not isinstance(
            value, list | tuple
        )
        arguments[name] = [value] if wrap_in_list else value
    return arguments


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
