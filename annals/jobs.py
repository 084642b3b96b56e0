"""Discovery of built-in jobs: public functions taking ``(spark, data_dir)``, except ``read_*``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from annals import plans, streaming


class ParameterError(ValueError):
    """Raised when a job parameter is unknown or its value is invalid."""


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith("_sql")
    ]
    return {
        name: job
        for module in modules
        for name, job in find_module_jobs(module).items()
    }


def find_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith(("_", "read_"))
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def parse_parameters(
    job: Callable, assignments: Iterable[str]
) -> dict[str, str | int | bool]:
    """Parse strings like ``count=5`` into keyword arguments, each cast to its default's type."""
    converters = {str: str, int: int, bool: {"true": True, "false": False}.__getitem__}
    parameters = inspect.signature(job).parameters
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            kwargs[name] = converters[type(parameters[name].default)](raw_value)
        except (KeyError, ValueError):
            raise ParameterError(f"{job.__name__} does not take {assignment}") from None
    return kwargs


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
