"""Registry of the predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crowdtape import plans

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return every function in this package with the signature `(spark, data_dir)`, keyed by name."""
    return {
        name: member
        for name, member in _list_module_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def get_sql_statements() -> dict[str, str]:
    """Return each query's DuckDB SQL, if defined, from the constant matching its uppercased name."""
    constants = dict(_list_module_members())
    return {
        name: constants[name.upper()] for name in queries() if name.upper() in constants
    }


def _list_module_members() -> list[tuple[str, object]]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [
        member
        for module in modules
        for member in vars(importlib.import_module(module.name)).items()
    ]
