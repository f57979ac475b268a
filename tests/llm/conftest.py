import io
import pickle

import pytest
from pyspark import Broadcast, cloudpickle


class _LibraryImportGuard(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "gridtally"
        ), f"a task would import {module}.{name}"
        # Broadcast variables can only be deserialized inside a task, so substitute their ID.
        return (
            int if module == Broadcast.__module__ else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def tasks_bring_their_own_code(monkeypatch):
    """Assert that pickled task payloads deserialize on executors without this library installed."""
    original_dumps = cloudpickle.dumps

    def checked_dumps(*args) -> bytes:
        payload = original_dumps(*args)
        _LibraryImportGuard(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(cloudpickle, "dumps", checked_dumps)
