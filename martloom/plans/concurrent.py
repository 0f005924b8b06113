"""Submit independent Spark jobs at the same time.

Spark schedules jobs from several driver threads concurrently (FIFO by default, or
the FAIR pool). Steps that do not depend on each other, such as the three dimension
upserts of a load, run side by side, so their short stages overlap instead of
queueing. The first failure is raised once every step has finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_all(*steps: Callable[[], Any]) -> list[Any]:
    """Run the steps in parallel threads and return their results in order."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
