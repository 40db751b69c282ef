"""Moving rows of varying length between Arrow and NumPy inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row, none of which may be empty."""
    return np.add.reduceat(values, bounds[:-1])


def slices_by_size(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of rows that total at most ``limit``, or else hold a single row."""
    bounds, start = lengths_to_bounds(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def batch_texts_by_size(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """The texts in runs of about ``limit`` bytes. None may be null."""
    return (
        texts[rows]
        for rows in slices_by_size(pc.binary_length(texts).to_numpy(), limit)
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per row, which the JVM copies whole instead of element by element."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that ``to_binary`` was given. It also gives the bytes of texts."""
    rows = rows.cast(pa.large_binary())
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def dictionary_encode_words(
    texts: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words with A to Z in lower case, the index of every word, and text bounds."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    pieces = split.flatten()
    # White space at either end of a text leaves an empty piece there.
    is_word = pc.not_equal(pieces, "")
    empty = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    bounds = split.offsets.to_numpy()
    coded = pieces.filter(is_word).dictionary_encode()
    return (
        coded.dictionary,
        coded.indices.to_numpy(),
        bounds - np.searchsorted(empty, bounds),
    )


def schedule_time_steps(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stepping through all rows at once: the rows longest first, and how many last each step.

    The positions of step ``t`` are ``bounds[order][: active[t]] + t``, so no row is padded.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
