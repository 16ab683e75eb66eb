"""Find the declarative SQL statement that restates a report, by report name."""

from __future__ import annotations

import importlib
import pkgutil

import subrev.plans


def sql_for(name: str) -> str | None:
    attr = f"{name.upper()}_SQL"
    for info in pkgutil.iter_modules(subrev.plans.__path__):
        module = importlib.import_module(f"subrev.plans.{info.name}")
        if hasattr(module, attr):
            return getattr(module, attr)
    return None
