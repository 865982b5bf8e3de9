"""Predefined jobs over the tables of a membership service.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Output files
are written to `spark.veilframe.outputFolder`, or to a temporary directory if it is unset. Jobs
that can be expressed in SQL have a DuckDB reference query, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions with signature (spark, sf_dir), keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
