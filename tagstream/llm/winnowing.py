"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each character k-gram is hashed, and the minimum of every ``window`` consecutive hashes is selected.
Texts with a common substring of ``k + window - 1`` characters therefore share a hash, and matches
shorter than ``k`` do not count. Whitespace and case are ignored; positions index the original text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    sha2,
    size,
    try_divide,
)

from tagstream.llm.arrays import (
    to_list_array,
    to_struct_array,
    mix,
    counts_to_offsets,
    concat_ranges,
)
from tagstream.llm.frames import make_text_udf
from tagstream.llm.tokens import code_points

FINGERPRINT_SCHEMA = "hashes array<long>, positions array<int>"

# Base of the rolling hash, which is computed modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
# Non-ASCII code points with the Unicode White_Space property.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_LOW_32_MASK = np.uint64(2**32 - 1)
_SLICE_BYTES = 64 * 1024


def _rolling_hashes(char_codes: np.ndarray, k: int) -> np.ndarray:
    """Compute the polynomial hash of every k-gram using prefix sums."""
    powers = np.cumprod(np.full(len(char_codes), _BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(char_codes), pow(_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.cumulative_sum(char_codes * powers, include_initial=True)
    return mix(
        (prefix_sums[k:] - prefix_sums[:-k]) * inverse_powers[: len(prefix_sums) - k]
    )


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of each window's rightmost minimum hash, comparing the high 32 bits."""
    sort_keys = (hashes | _LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        width = width + step
    return (~sort_keys & _LOW_32_MASK).view(np.int64)


def _winnow(texts: pa.Array, k: int, window: int) -> pa.StructArray:
    char_codes, lengths = code_points(pc.utf8_lower(texts))
    is_non_space = (char_codes != ord(" ")) & (char_codes - ord("\t") > 4)
    non_ascii_indices = np.flatnonzero(char_codes >= _UNICODE_SPACES[0])
    is_non_space[non_ascii_indices] = ~np.isin(
        char_codes[non_ascii_indices], _UNICODE_SPACES
    )
    source_indices = np.flatnonzero(is_non_space)
    text_offsets = counts_to_offsets(lengths)
    stripped_offsets = np.searchsorted(source_indices, text_offsets)
    stripped_lengths = np.diff(stripped_offsets)

    # Pad each text to at least one full window, so that short texts also get a hash.
    padded_lengths = np.maximum(stripped_lengths, k + window - 1)
    padded_offsets = counts_to_offsets(padded_lengths)
    padded_codes = np.zeros(padded_offsets[-1], np.uint64)
    padded_codes[concat_ranges(padded_offsets[:-1], stripped_lengths)] = (
        char_codes[source_indices] + 1
    )
    hashes = _rolling_hashes(padded_codes, k)
    kgram_counts = np.maximum(stripped_lengths - k + 1, 1)
    hashes[
        concat_ranges(
            padded_offsets[:-1] + kgram_counts, padded_lengths - k + 1 - kgram_counts
        )
    ] = (2**64 - 1)

    window_starts = concat_ranges(
        padded_offsets[:-1],
        np.where(stripped_lengths > 0, padded_lengths - k - window + 2, 0),
    )
    min_indices = _rightmost_minima(hashes, window)[window_starts]
    min_indices = min_indices[np.diff(min_indices, prepend=-1) > 0]
    hash_counts = np.diff(np.searchsorted(min_indices, padded_offsets))
    positions = source_indices.take(
        min_indices
        + np.repeat(stripped_offsets[:-1] - padded_offsets[:-1], hash_counts),
        mode="clip",
    )
    positions -= np.repeat(text_offsets[:-1], hash_counts)
    return to_struct_array(
        hashes=to_list_array(hashes[min_indices].view(np.int64), hash_counts),
        positions=to_list_array(positions.astype(np.int32), hash_counts),
    )


def fingerprint(text: str | Column, k: int = 20, window: int = 21) -> Column:
    """Return a text's winnowed ``hashes`` in text order, with the ``positions`` of their k-grams.

    Positions are zero-based code point offsets. Ties within a window go to the rightmost hash. A
    text shorter than one window has one hash; null, empty or blank text has none. The result
    depends only on the text, so duplicate rows get identical fingerprints. As a column expression,
    it leaves the DataFrame's rows and other columns unchanged.
    """
    return make_text_udf(
        lambda texts: _winnow(texts, k, window), FINGERPRINT_SCHEMA, _SLICE_BYTES
    )(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left, right = left["hashes"], right["hashes"]
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Pair each position of a shared hash in ``left`` with its first position in ``right``."""

    def match_positions(
        left_fp: pa.Scalar, right_fp: pa.Scalar
    ) -> list[tuple[int, int]]:
        left_fp, right_fp = left_fp.as_py(), right_fp.as_py()
        first_positions = dict(
            zip(reversed(right_fp["hashes"]), reversed(right_fp["positions"]))
        )
        return [
            (pos, first_positions[key])
            for key, pos in zip(left_fp["hashes"], left_fp["positions"])
            if key in first_positions
        ]

    @arrow_udf("array<struct<left: int, right: int>>")
    def match_positions_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        result_type = pa.list_(pa.struct({"left": pa.int32(), "right": pa.int32()}))
        return pa.array(map(match_positions, left_batch, right_batch), result_type)

    return match_positions_udf(left, right)


def fingerprint_digest(fingerprints: Column) -> Column:
    """Return the hex SHA-256 of a fingerprint's hashes, for use as a compact grouping key."""
    return sha2(array_join(fingerprints["hashes"].cast("array<string>"), ","), 256)
