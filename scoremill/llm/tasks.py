"""Helpers for Python workers that process Arrow batches of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

import scoremill
from scoremill.storage import files
from scoremill.storage.scratch import create_scratch_folder

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that lack it. Runs once per SparkContext."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(scoremill.__file__).parent
    # If the library was imported from an archive, --py-files has already distributed it.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package.parent)), source.read_bytes()
                )
        path = files.qualify_path(
            spark, f"{create_scratch_folder(spark, 'library')}/{package.name}-tasks.zip"
        )
        files.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def chunk_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices that split a string, binary or numeric list array into evenly sized chunks.

    A chunk may exceed ``max_bytes`` by up to the size of its last value.
    """
    if pa.types.is_list(values.type):
        sizes = pc.multiply(values.value_lengths(), values.type.value_type.byte_width)
    else:
        sizes = pc.binary_length(values)
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    if len(ends):
        target_offsets = np.linspace(0, ends[-1], ends[-1] // max_bytes + 2)[1:-1]
        boundaries = np.unique(
            [0, *(np.searchsorted(ends, target_offsets) + 1), len(ends)]
        )
        yield from (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. n - 1`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a flat NumPy array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat_values = np.frombuffer((content or b"")[offsets[0] : offsets[-1]], dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack(flat_values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat values and offsets. The inverse of ``unpack``."""
    byte_offsets = pa.array(offsets * flat_values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(flat_values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, content]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
