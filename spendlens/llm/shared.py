"""Intermediate results in the folder that all executors share, and memory that outlives a task."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

from spendlens.sources.tables import new_folder, stored

__all__ = ["kept_in_worker", "new_folder", "stored"]

Made = TypeVar("Made")


def kept_in_worker(key: Hashable, make: Callable[[], Made]) -> Made:
    """What ``make`` gives, made once in each Python worker, which serves many tasks."""
    memory = sys.modules.setdefault("spendlens-worker-memory", ModuleType("spendlens-worker-memory")).__dict__
    if key not in memory:
        memory[key] = make()
    return memory[key]
