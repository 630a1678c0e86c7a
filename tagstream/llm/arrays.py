"""NumPy helpers for ragged arrays, stored as flat values plus per-list lengths."""

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(values, counts_to_offsets(counts)[:-1][non_empty])
    return sums


def find_equal_runs(values: np.ndarray) -> list[tuple[int, slice]]:
    """Return ``(value, slice)`` for each run of consecutive equal values."""
    boundaries = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
    return [
        (int(values[a]), slice(a, b))
        for a, b in zip(boundaries, boundaries[1:])
        if a < b
    ]


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of a numeric Arrow list array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
