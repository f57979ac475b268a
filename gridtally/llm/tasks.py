"""Utilities for Python workers: size-bounded batch slicing, model caching and file I/O."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from gridtally.llm.frames import sanitize_text
from gridtally.sources.files import Location

# Bytes of text processed at a time. The intermediate arrays are about 50 times as large.
SLICE_BYTES = 1 << 18

# Caps the broadcast size, well above the size of any real vocabulary.
MAX_MODEL_BYTES = 64 << 20


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices, each no larger than `limit` plus its first row's size."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [
        slice(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        if len(sizes)
    ]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def map_texts(
    text: Column | str,
    convert: Callable[[list[str]], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `convert` to whole texts in an Arrow UDF, one size-bounded batch slice at a time."""

    @arrow_udf(result_type)
    def convert_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts, slice_bytes):
                yield convert(texts[chunk].to_pylist())

    return convert_texts(sanitize_text(text))


class WorkerCachedModel[Model]:
    """A model that each Python worker builds once from broadcast data and caches across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Model], **data):
        self._build = factory
        self._holder = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Model:
        cache = self._holder.value
        if "model" not in cache:
            cache["model"] = self._build(**cache["data"])
        return cache["model"]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> bytes:
    """Read a vocabulary file, raising `ValueError` if it is too large to broadcast."""
    with open_file(path) as file:
        if file.size() > MAX_MODEL_BYTES:
            raise ValueError(
                f"{path} is too large for a vocabulary: {file.size()} bytes"
            )
        return file.read()


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme:
        return fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return fs.LocalFileSystem(), os.path.abspath(path)


def open_file(path: str) -> pa.NativeFile:
    """Open a local, HDFS or object-store file for random access."""
    file_system, resolved_path = _resolve_file_system(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename, so a failed task leaves no partial output file."""
    file_system, resolved_path = _resolve_file_system(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder, which must be new or empty, and return its full URI."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    return folder.uri()
