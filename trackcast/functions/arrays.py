"""Conversions between fixed-length array columns and NumPy matrices, for use on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from trackcast.functions.sql_text import quoted


def vector(cols: Sequence[str], element_type: str = "double") -> Column:
    """Combine numeric columns into a single array column."""
    return expr(
        f"array({', '.join(f'CAST({quoted(name)} AS {element_type})' for name in cols)})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row. NaN becomes null."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def pack_complex(real: np.ndarray | float, imag: np.ndarray) -> np.ndarray:
    """Pack two inputs into one complex array so that both can be summed in a single pass."""
    packed = np.empty(len(imag), complex)
    packed.real, packed.imag = real, imag
    return packed


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum values by index, like ``bincount`` but for any dtype."""
    totals = np.zeros(size, values.dtype)
    np.add.at(totals, indices, values)
    return totals
