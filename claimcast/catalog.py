"""The ready-made queries by name: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = ("plans", "quality", "analysis", "models", "ingest", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Functions of a session, a warehouse's location and optionally :class:`Options`."""
    modules = (
        import_module(f"claimcast.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
