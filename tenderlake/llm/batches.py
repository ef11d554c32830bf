"""Convert between Arrow batches and Python values within a task, in small chunks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``n_bytes`` to limit per-task memory usage."""
    for batch in batches:
        n_rows = max(1, batch.num_rows * n_bytes // max(batch.nbytes, n_bytes))
        for start in range(0, batch.num_rows, n_rows):
            yield batch.slice(start, n_rows)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each string, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, values)


def binary_to_matrix(rows: pa.Array, dtype: np.dtype | str, width: int) -> np.ndarray:
    """Decode binary values into a matrix, with one row of ``width`` numbers per value."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(-1, width)
