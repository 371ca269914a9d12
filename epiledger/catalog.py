"""Job discovery. A job is a public function that takes a SparkSession, then an input directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from epiledger import models, plans, streaming

_INPUT_DIR_PARAMS = ("landing", "store", "data_dir")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch, model and stream replay jobs, keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            jobs |= {
                name: job for name, job in members.items() if _is_job(job, module.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    leading_params = tuple(inspect.signature(member).parameters)[:2]
    is_public = not member.__name__.startswith("_")
    return is_public and leading_params in [
        ("spark", dir_param) for dir_param in _INPUT_DIR_PARAMS
    ]
