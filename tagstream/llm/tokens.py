"""Tokenize text batches into words or characters within a task. Nulls are treated as empty."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagstream.llm.arrays import find_equal_runs, mix, counts_to_offsets, concat_ranges

# Bytes of text NumPy processes at a time. Memory use is bounded by this or by the longest text.
SLICE_BYTES = 4 * 1024 * 1024


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return (
        chunk
        for _, chunk in find_equal_runs(counts_to_offsets(sizes)[:-1] // max_bytes)
    )


def rebatch_texts(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Rebatch texts with ``slice_by_bytes``, merging across input batch boundaries."""
    remainder = []
    for batch in batches:
        texts = pa.concat_arrays([*remainder, batch])
        chunks = [texts[chunk] for chunk in slice_by_bytes(texts, max_bytes)]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, with eight spaces after each text, and text offsets."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" " * 8
    )
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values. The last value must be false."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word count of each text.

    Words are split on ASCII whitespace, and A to Z are lowercased before hashing.
    """
    data, offsets = _to_padded_bytes(texts)
    starts, lengths = _find_true_runs((data != ord(" ")) & (data - ord("\t") > 4))
    lowered = data + (data - ord("A") < 26) * np.uint8(32)

    # Read each word in 8-byte blocks, hashing each block with its distance from the word's end.
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining = (np.repeat(lengths, block_counts) - block_offsets).view(np.uint64)
    u64_view = np.ndarray(max(len(data) - 7, 0), "<u8", lowered, strides=1)
    blocks = u64_view[np.repeat(starts, block_counts) + block_offsets] << (
        64 - (np.minimum(remaining, 8) << 3)
    )
    prefix_sums = np.cumsum(mix(mix(blocks) + remaining))[np.cumsum(block_counts) - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.diff(
        np.searchsorted(starts, offsets)
    )


class TokenizedBatch(NamedTuple):
    """A dictionary-encoded batch: ``distinct`` words, indices into them, and words per text."""

    distinct: pa.Array
    numbers: np.ndarray
    counts: np.ndarray


def tokenize_letters(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts into lowercase runs of Unicode letters and combining marks."""
    # Most separators are ASCII, and NumPy finds those much faster than a regex does.
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7f]+", " "
    )
    data, offsets = _to_padded_bytes(normalized)
    in_word = (data >= 0x80) | (data - ord("a") < 26)
    starts, lengths = _find_true_runs(in_word)
    buffers = pa.py_buffer(counts_to_offsets(lengths).astype(np.int32)), pa.py_buffer(
        data[in_word]
    )
    words = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    return TokenizedBatch(words.dictionary, words.indices.to_numpy(), counts)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count of each text."""
    texts = texts.cast(pa.string()).fill_null("")
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return points, pc.utf8_length(texts).to_numpy().astype(np.int64)
