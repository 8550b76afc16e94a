"""Catalog of built-in queries: functions of ``(spark, data_dir)`` that use the default settings."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost import jobs, models, plans, streaming
from milepost.streaming.feeds import live_feed

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by name, ordered by defining module."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (jobs, plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_query(member) and member.__module__ == module.__name__
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member is live_feed:
        return False
    return list(inspect.signature(member).parameters) == ["spark", "data_dir"]
