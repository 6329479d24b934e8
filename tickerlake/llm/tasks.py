"""Helpers for Python UDFs: shipping this package to the executors and bounding the size of Arrow batches."""

import io
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tickerlake.sources.files import Folder
from tickerlake.workspace import generate_shared_path

ARROW_BATCH_BYTES = 7 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-sources.zip"


def configure_session_for_udfs(spark: SparkSession) -> None:
    """Configure a session to run this package's Python UDFs.

    Sets a small Arrow batch size unless the session already specifies one. Spark's default suits narrow rows; with
    documents, every task would hold several copies of a 64 MB batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    folder = Folder(spark, generate_shared_path(spark, "code"))
    folder.create_file(_ARCHIVE, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.create()}/{_ARCHIVE}")


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte buffer and the value offsets for an array of non-null strings or binaries."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at the given byte offsets; the inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of non-null values, each exceeding `target_bytes` by at most one value."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // target_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    ):
        yield slice(start, stop)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
