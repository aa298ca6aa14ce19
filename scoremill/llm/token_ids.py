"""Conversions for the two token id column formats.

Ids are stored either as an ``array<int>`` or *packed* into one binary value of little-endian
unsigned 32-bit integers. Training programs load the packed format, and Spark can checksum it.
"""

import numpy as np
import pyarrow as pa

from scoremill.llm.tasks import to_list_array, lengths_to_offsets, pack, unpack

ID_DTYPE = "<u4"


def ids_type(packed: bool) -> str:
    """Return the Spark SQL type of a token id column."""
    return "binary" if packed else "array<int>"


def ids_to_arrow(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Convert flat token ids to an Arrow array, split into rows at ``offsets``."""
    ids = ids.astype(ID_DTYPE, copy=False)
    return (
        pack(ids, offsets) if packed else to_list_array(ids.astype(np.int32), offsets)
    )


def ids_from_arrow(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ids and row offsets from either format, treating null rows as empty."""
    if not pa.types.is_list(column.type):
        return unpack(column.fill_null(b""), ID_DTYPE)
    ids = column.flatten()
    if ids.null_count:
        raise ValueError("a list of token ids holds a null")
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return ids.cast(pa.uint32()).to_numpy(), lengths_to_offsets(lengths)
