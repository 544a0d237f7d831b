"""Job discovery for lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's ``(spark, source_dir, ...)`` functions by name, in subject order."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if function.__module__ == module_info.name and parameters[:2] == [
                "spark",
                "source_dir",
            ]:
                jobs[name] = function
    return jobs
