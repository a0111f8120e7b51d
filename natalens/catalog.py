"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from natalens import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member)
    }


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
