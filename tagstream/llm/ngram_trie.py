"""One shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

An n-gram is a path of word ids: its context in reverse order, followed by the word itself. Each
level stores two non-decreasing sequences. ``pointers`` holds the start offset of each parent's
children. ``words`` holds the child ids, each offset by the last value before its sibling group, so
a child is found with one successor search relative to its context.
"""

from collections.abc import Sequence

import numpy as np

from tagstream.llm.arrays import counts_to_offsets, segment_sums
from tagstream.llm.elias_fano import EliasFano

# Probabilities are quantised to one byte, with the finest steps near 1 and a minimum of 10 ** -16.
_DECADES = 16
_PROBABILITIES = 10 ** (-_DECADES * (np.arange(256) / 255) ** 2)


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.sqrt(np.abs(np.log10(probabilities)) / _DECADES) * 255
    return np.minimum(np.rint(codes), 255).astype(np.uint8)


Level = tuple[np.ndarray, np.ndarray]


def merge_prefixes(paths: Sequence[np.ndarray]) -> tuple[list[Level], np.ndarray]:
    """Merge paths into a sorted trie; return per-level (parents, word ids) and each path's leaf."""
    levels = []
    nodes = np.zeros(len(paths[0]), np.int64)
    for word_ids in paths:
        bits = int(word_ids.max(initial=0)).bit_length()
        keys, nodes = np.unique(nodes << bits | word_ids, return_inverse=True)
        levels.append((keys >> bits, keys & ((1 << bits) - 1)))
    return levels, nodes


def count_paths(paths: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the count of each distinct path, sorted by path."""
    levels, leaf_ids = merge_prefixes(paths)
    indices = np.empty(len(levels[-1][0]), np.int64)
    indices[leaf_ids] = np.arange(len(leaf_ids))
    return indices, np.bincount(leaf_ids)


def build_trie(
    paths: Sequence[np.ndarray], counts: np.ndarray, discounts: Sequence[float]
) -> dict[str, np.ndarray]:
    """Build a trie's arrays from partial counts covering every n-gram of a set of contexts.

    Each n-gram stores its discounted probability given its context. Each context stores the
    probability mass removed by discounting, which is the backoff weight to the next shorter context.
    """
    levels, leaf_ids = merge_prefixes(paths)
    counts = np.bincount(leaf_ids, counts).astype(np.int64)
    trie, parent_count = {}, 1
    for depth in range(len(paths)):
        parents, word_ids = levels.pop(0)
        child_counts = np.bincount(parents, minlength=parent_count)
        pointers = counts_to_offsets(child_counts)
        # Ids are 1-based here, and the leading 0 is the base value for the first sibling group.
        values = np.concatenate(([0], word_ids + 1))
        values[1:] += counts_to_offsets(values[pointers[1:]])[parents]
        for name, sequence in (("pointers", pointers), ("words", values)):
            encoded = EliasFano.encode(sequence)._asdict()
            trie |= {f"{name}{depth}.{field}": encoded[field] for field in encoded}
        parent_count = len(word_ids)

    ngram_discounts = np.array([0, *discounts])[np.minimum(counts, len(discounts))]
    context_totals = segment_sums(counts, child_counts)
    trie["shares"] = _quantise((counts - ngram_discounts) / context_totals[parents])
    trie["backoffs"] = _quantise(
        segment_sums(ngram_discounts, child_counts) / context_totals
    )
    return trie


def lookup_ngrams(
    trie: dict[str, np.ndarray], paths: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted probability and its context's backoff weight.

    Unseen n-grams get probability 0, and unseen contexts get backoff weight 1.
    """

    def load_sequence(name: str) -> EliasFano:
        return EliasFano(*(trie[f"{name}.{field}"] for field in EliasFano._fields))

    # Merge the query paths so that shared prefixes are searched only once, in trie order.
    levels, leaf_ids = merge_prefixes(paths)
    nodes = np.zeros(1, np.int64)
    for depth, (parents, word_ids) in enumerate(levels):
        pointers = load_sequence(f"pointers{depth}")
        values = load_sequence(f"words{depth}")
        contexts, (start, end) = nodes, pointers.pairs_at(nodes[nodes >= 0])
        active_idx = np.flatnonzero(contexts[parents] >= 0)
        context_idx = (np.cumsum(contexts >= 0) - 1)[parents[active_idx]]
        index, is_match = values.successor(
            values.at(start)[context_idx] + word_ids[active_idx] + 1
        )
        nodes = np.full(len(word_ids), -1)
        nodes[active_idx] = np.where(
            is_match & (index <= end[context_idx]), index - 1, -1
        )

    def dequantise(name: str, node_ids: np.ndarray, default: float) -> np.ndarray:
        return np.where(
            node_ids >= 0, _PROBABILITIES.take(trie[name].take(node_ids)), default
        )

    return (
        dequantise("shares", nodes, 0.0)[leaf_ids],
        dequantise("backoffs", contexts, 1.0)[parents[leaf_ids]],
    )
