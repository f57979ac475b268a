"""Fault injection for interrupting a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest


@contextmanager
def stopped_before(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to fail on its n-th call, and assert that the block raises that error."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_once):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
