"""Query discovery: find the public functions that take `(spark, data_dir)` and read a directory of landing tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from stridelake import analytics, audits, models, plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for package in (plans, audits, analytics, models, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in vars(import_module(module_info.name)).items():
                is_public = (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and name[0] != "_"
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries
