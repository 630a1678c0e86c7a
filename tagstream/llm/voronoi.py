"""Task-local Voronoi partitioning for the Jaccard join: pivots, cells and replication windows.

Jaccard distance is a metric. So if two sets within ``radius`` of each other have different nearest
pivots, each is at most twice the radius farther from the other's pivot than from its own. The set
with the higher pivot index is replicated to the other's cell, where the pair is compared.

Every member of a region has a bitmask. Pairs that share a bit are skipped: they are compared
elsewhere, are already linked, or cannot be linked. Each link is therefore found exactly once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagstream.llm.arrays import flatten_list_array, counts_to_parent_indices

PIVOT_SAMPLE_SIZE = 24
# A cell is split further only if it holds at most this fraction of its parent region.
MAX_CELL_SIZE_RATIO = 0.75

_FEW_MEMBERS = 8
_LAST_BIT = 60
# Tolerance for floating-point error in distances: widens windows and narrows cores.
_EPSILON = 1e-9


@dataclass(frozen=True)
class JoinRules:
    """Join settings. Two sets are linked if their Jaccard similarity is at least ``threshold``.

    If ``count_links`` is false, links within an already connected component may be skipped.
    """

    threshold: Fraction
    count_links: bool

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    def reaches(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` for integer arrays or columns."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )


class Pivot(NamedTuple):
    """A point in the metric space: a ``row``'s shingle set, or the consensus of its neighbours."""

    row: int
    shingles: np.ndarray
    size: int


class Cell(NamedTuple):
    """A pivot's assigned members and replicas. ``core`` members are linked without comparison."""

    pivot: int
    rows: np.ndarray
    masks: np.ndarray
    core: np.ndarray


def _to_bitsets(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return bitsets over the items that occur in multiple sets, and each set's full size."""
    items, sizes = flatten_list_array(lists)
    _, item_ids, item_counts = np.unique(items, return_inverse=True, return_counts=True)
    is_shared = item_counts[item_ids] > 1
    bit_indices = (np.cumsum(item_counts > 1) - 1)[item_ids[is_shared]]
    bitsets = np.zeros(
        (len(sizes), np.count_nonzero(item_counts > 1) // 64 + 1), np.uint64
    )
    word_indices = (
        counts_to_parent_indices(sizes)[is_shared] * bitsets.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitsets.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets, sizes


class Region:
    """A region's rows: ``node``, ``copies``, ``shingles`` and ``earlier`` (preceding regions)."""

    def __init__(self, members: pa.Table, rules: JoinRules):
        self.rules = rules
        self.nodes = members["node"].to_numpy()
        self.copies = members["copies"].to_numpy()
        self._shingles, self._sizes = _to_bitsets(members["shingles"])
        self._earlier, self._visits = _to_bitsets(members["earlier"])

    def _point(self, row: int) -> Pivot:
        return Pivot(row, self._shingles[row], self._sizes[row])

    def _consensus(self, row: int, neighbours: np.ndarray) -> Pivot:
        """Build a pivot from the shingles in most ``neighbours``, approximating their original."""
        shingle_counts = np.unpackbits(
            self._shingles[neighbours].view(np.uint8), axis=1
        ).sum(axis=0)
        majority = shingle_counts > len(neighbours) / 2
        return Pivot(
            row, np.packbits(majority).view(np.uint64), np.count_nonzero(majority)
        )

    def _overlaps(
        self, rows: np.ndarray, other: Pivot
    ) -> tuple[np.ndarray, np.ndarray]:
        popcounts = np.bitwise_count(self._shingles[rows] & other.shingles)
        intersections = popcounts.sum(axis=1, dtype=np.int64)
        return intersections, self._sizes[rows] + other.size - intersections

    def _distances(self, rows: np.ndarray, pivots: Iterable[Pivot]) -> np.ndarray:
        return np.stack(
            [1 - np.divide(*self._overlaps(rows, pivot)) for pivot in pivots], axis=1
        )

    def partners(self, rows: np.ndarray, other: int) -> np.ndarray:
        """Return the ``rows`` that match ``other``, skipping pairs that share an earlier region."""
        rows = rows[~(self._earlier[rows] & self._earlier[other]).any(axis=1)]
        return rows[self.rules.reaches(*self._overlaps(rows, self._point(other)))]

    def choose_pivots(self, sample: np.ndarray) -> list[Pivot]:
        """Greedily select sample members outside each other's windows, most central first.

        When links are counted, core members need not link to their pivot, so the pivot can be a
        consensus set more central than any member. The selection depends only on the sample, not
        on the rest of the region.
        """
        distances = self._distances(sample, map(self._point, sample))
        # Shingles unique to one row have no bit, which would give that row a nonzero self-distance.
        np.fill_diagonal(distances, 0)
        is_near = distances <= 2 * self.rules.radius
        selected = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
            if not is_near[candidate, selected].any():
                selected.append(candidate)
        use_consensus = (is_near.sum(axis=1) > 2) & self.rules.count_links
        return [
            (
                self._consensus(row, sample[is_near[i]])
                if use_consensus[i]
                else self._point(row)
            )
            for i, row in zip(selected, sample[selected])
        ]

    def cells(
        self, rows: np.ndarray, masks: np.ndarray, pivots: list[Pivot], bit: int
    ) -> Iterator[Cell]:
        """Partition rows by pivot, setting mask ``bit`` on replicas and ``bit + 1`` on the core."""
        distances = self._distances(rows, pivots)
        assignments = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        if self.rules.count_links:
            # Any two sets within half the radius of the same pivot are linked to each other.
            no_exclusions = (masks == 0) & (self._visits[rows] == 0)
            is_central = no_exclusions & (
                min_distances <= self.rules.radius / 2 - _EPSILON
            )
        else:
            is_central = min_distances <= self.rules.radius - _EPSILON
        for i, pivot in enumerate(pivots):
            in_window = (
                distances[:, i] - min_distances <= 2 * self.rules.radius + _EPSILON
            )
            is_replica = in_window & (assignments > i)
            is_core = is_central & (assignments == i)
            cell_masks = masks | (is_replica + 2 * is_core) << bit
            in_cell = is_replica | (assignments == i)
            yield Cell(pivot.row, rows[in_cell], cell_masks[in_cell], is_core[in_cell])


def join_region(members: pa.Table, rules: JoinRules) -> pa.Table:
    """Self-join a region that fits in one task, splitting until cells are small or stop shrinking.

    Returns each linked ``node``, the number of documents it ``links`` to in this region, and
    ``other``, the representative of its local connected component. Pairs are never materialized.
    """
    region = Region(members, rules)
    link_counts = np.zeros(members.num_rows, np.int64)
    components = np.arange(members.num_rows)

    def merge_components(rows: np.ndarray, other: int) -> None:
        to_merge = np.zeros(len(components), bool)
        to_merge[components[rows]] = True
        components[to_merge[components]] = components[other]

    def compare_pairs(rows: np.ndarray, masks: np.ndarray) -> None:
        for i in range(1, len(rows)):
            matches = region.partners(rows[:i][masks[:i] & masks[i] == 0], rows[i])
            link_counts[matches] += region.copies[rows[i]]
            link_counts[rows[i]] += region.copies[matches].sum()
            merge_components(matches, rows[i])

    def split_and_join(rows: np.ndarray, masks: np.ndarray) -> None:
        bit = int(masks.max()).bit_length()
        for cell in region.cells(
            rows, masks, region.choose_pivots(rows[:PIVOT_SAMPLE_SIZE]), bit
        ):
            core_rows = cell.rows[cell.core]
            link_counts[core_rows] += (
                region.copies[core_rows].sum() - region.copies[core_rows]
            )
            if len(core_rows):
                merge_components(core_rows, core_rows[0])
            if len(cell.rows) > 1 and not np.bitwise_and.reduce(cell.masks):
                can_split = (
                    _FEW_MEMBERS < len(cell.rows) <= MAX_CELL_SIZE_RATIO * len(rows)
                )
                (split_and_join if can_split and bit < _LAST_BIT else compare_pairs)(
                    cell.rows, cell.masks
                )

    order = np.argsort(members["draw"].to_numpy(), kind="stable")
    split_and_join(order, members["mask"].to_numpy()[order])
    min_nodes = np.full(len(components), region.nodes.max())
    np.minimum.at(min_nodes, components, region.nodes)
    is_linked = np.bincount(components)[components] > 1
    result = pa.table(
        {"node": region.nodes, "other": min_nodes[components], "links": link_counts}
    )
    return result.filter(is_linked)


def split_region_chunk(chunk: pa.Table, rules: JoinRules, bit: int) -> pa.Table:
    """Partition one chunk of a large region into cells, adding ``pivot`` and ``core`` columns.

    Every chunk includes the same ``sampled`` rows, so all chunks select the same pivots.
    """
    chunk = chunk.sort_by([("draw", "ascending"), ("node", "ascending")])
    region = Region(chunk, rules)
    is_sampled = chunk["sampled"].to_numpy()
    pivots = region.choose_pivots(np.flatnonzero(is_sampled))
    rows = np.flatnonzero(~is_sampled)
    members = chunk.drop_columns(["sampled", "share", "mask"])
    return pa.concat_tables(
        members.take(cell.rows)
        .append_column("mask", pa.array(cell.masks))
        .append_column(
            "pivot", pa.array(np.full(len(cell.rows), region.nodes[cell.pivot]))
        )
        .append_column("core", pa.array(cell.core))
        for cell in region.cells(rows, chunk["mask"].to_numpy()[rows], pivots, bit)
    )
