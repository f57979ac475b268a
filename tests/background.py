"""Run parametrized test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `run` with the parameters of each selected test in the module; yield futures by test name."""
    tests = [item for item in request.session.items if item.path == request.path]
    pool = ThreadPoolExecutor(5)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
