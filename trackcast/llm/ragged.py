"""Task-local ragged arrays: variable-length lists stored as flat values and ``bounds`` offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of all ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def value_counts(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values, counts and bounds. Values must be non-negative."""
    value_bits = int(values.max(initial=0)).bit_length()
    key_dtype = np.uint32 if len(bounds) << value_bits < 2**32 else np.uint64
    list_prefixes = np.arange(len(bounds), dtype=key_dtype) << value_bits
    keys = np.repeat(list_prefixes[:-1], np.diff(bounds)) | values.astype(
        key_dtype, copy=False
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        (keys & (1 << value_bits) - 1).astype(np.int64),
        counts,
        keys.searchsorted(list_prefixes),
    )


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list. Elements may be vectors, and an empty list sums to 0."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return totals


def unpack(values: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy data view and the bounds of a string or binary array with no nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    bounds = bounds[values.offset : values.offset + len(values) + 1].astype(np.int64)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def pack(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the bytes of each list."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])
