"""Run the Spark jobs of parametrised tests concurrently.

With only a few rows, a job's runtime is dominated by query planning, which uses a single core.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pytest

_MAX_CONCURRENT_JOBS = 5


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, work: Callable[..., Any], *parameters: str
) -> Iterator[Callable[..., Any]]:
    """Submit ``work`` with the ``parameters`` of each selected test that uses the calling fixture.

    Yields a function that takes those parameter values, blocks until the matching job finishes,
    and returns its result or raises its exception.
    """
    param_sets = dict.fromkeys(
        tuple(test.callspec.params[name] for name in parameters)
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {values: pool.submit(work, *values) for values in param_sets}
        yield lambda *values: futures[values].result()
        pool.shutdown(cancel_futures=True)
