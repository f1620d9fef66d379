"""Helpers for handling text as contiguous UTF-8 byte buffers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def sanitize_utf8(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode it."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def opens_character(data: bytes) -> np.ndarray:
    """Return a mask that is true at the first byte of each code point."""
    return np.frombuffer(data, np.uint8) & 0xC0 != 0x80


def slice_by_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the byte slices between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
