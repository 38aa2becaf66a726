"""Running independent Spark jobs side by side.

Small jobs (a dimension, a report) rarely fill a cluster on their own; Spark
schedules jobs submitted from several threads together, so idle slots of one
job run tasks of another. The first failure is raised after all jobs end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: Mapping[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Runs each task in its own thread; returns results in the order of ``tasks``.

    The caller's context variables hold in every thread.
    """
    if max_workers <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=max_workers, thread_name_prefix="kibble-job") as pool:
        futures = {name: pool.submit(copy_context().run, task) for name, task in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
