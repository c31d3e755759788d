"""Job discovery. A job is any public function that takes ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "quality", "analytics", "streaming", "models")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. Any additional job parameters are keyword-only with defaults."""
    return {
        name: member
        for module in _iter_modules()
        for name, member in vars(module).items()
        if not name.startswith("_") and _is_job(member, module)
    }


def _iter_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = importlib.import_module(f"larderlake.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_job(member: object, module: ModuleType) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module.__name__:
        return False
    return inspect.getfullargspec(member).args == ["spark", "data_dir"]
