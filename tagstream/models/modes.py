"""Detect operating modes by k-means clustering of each model's input patterns."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    lit,
    log,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from tagstream.functions.parsing import with_columns_evaluated_once
from tagstream.functions.vectors import squared_distance
from tagstream.models.passes import fit_models
from tagstream.operators.joins import join_dimension

RESTARTS = 6

# Distances are compared to this many decimals, so that ties don't depend on summation order.
_DECIMALS = 10


@dataclass(frozen=True)
class _KMeans:
    """k-means++ initialisation, then Lloyd's algorithm until convergence, for all restarts at once.

    ``centers`` has one row per restart and mode, which is NaN for an empty cluster. Seeds are
    chosen by weighted sampling: each pattern's exponential variates (``waits``) are divided by its
    squared distance to the nearest center, and the smallest key is selected. Taking a minimum
    samples from all patterns, however they are partitioned.
    """

    modes: int
    returns = "centers array<array<double>>"

    def summarise(self, state: dict, batch: dict[str, np.ndarray]) -> tuple:
        points = batch["features"]
        num_passes = state.get("passes", 0)
        distances = np.ones((RESTARTS, 1, len(points)))
        if num_passes:
            squared_distances = [
                ((points - centers[:, None]) ** 2).sum(axis=2)
                for centers in state["centers"]
            ]
            distances = np.nan_to_num(squared_distances, nan=np.inf).round(_DECIMALS)
        min_distances = distances.min(axis=1)
        if num_passes < self.modes:
            sampling_keys = (
                batch["waits"][:, num_passes :: self.modes].T / min_distances
            )
            return sampling_keys.min(axis=1), points[sampling_keys.argmin(axis=1)]
        membership = distances.argmin(axis=1)[:, None] == np.arange(self.modes)[:, None]
        return membership @ points, membership.sum(axis=2), min_distances.sum(axis=1)

    def advance(self, state: dict, summaries: list[tuple]) -> dict:
        partials = [np.stack(partial) for partial in zip(*summaries)]
        if state.get("passes", 0) < self.modes:
            sampling_keys, candidates = partials
            seeds = candidates[sampling_keys.argmin(axis=0), np.arange(RESTARTS), None]
            seeds[np.isinf(sampling_keys.min(axis=0))] = np.nan
            return {
                "centers": np.concatenate(
                    [state.get("centers", seeds[:, :0]), seeds], axis=1
                )
            }

        cluster_sums, cluster_sizes, inertias = (
            partial.sum(axis=0) for partial in partials
        )
        centers = cluster_sums / cluster_sizes[..., None]
        if not np.array_equal(centers, state["centers"], equal_nan=True):
            return {"centers": centers}
        best_restart = np.argmax(inertias <= inertias.min() * (1 + 1e-9) + 1e-9)
        return {
            "result": {
                "centers": [
                    centers[best_restart, cluster_sizes[best_restart] > 0].tolist()
                ]
            }
        }


def find_modes(patterns: DataFrame, num_modes: int = 4) -> DataFrame:
    """Assign each pattern a ``mode_id`` and its squared ``distance`` to that mode's centroid."""
    hashes = (
        xxhash64("interval_start", lit(seed)) for seed in range(RESTARTS * num_modes)
    )
    exponential_variates = array(
        *(-log((shiftrightunsigned(h, 12) + 0.5) / 2.0**52) for h in hashes)
    )
    training_set = patterns.select(
        "model_id", "interval_start", "features", exponential_variates.alias("waits")
    )
    centers = fit_models(training_set, _KMeans(num_modes), "interval_start")

    distances = transform(
        "centers", lambda center: squared_distance("features", center)
    )
    with_distances = with_columns_evaluated_once(
        join_dimension(patterns, centers, ["model_id"]), distances=distances
    )
    min_distance = array_min("distances")
    is_nearest = transform(
        "distances", lambda distance: distance <= min_distance + 10.0**-_DECIMALS
    )
    mode_id = (array_position(is_nearest, True) - 1).cast("int").alias("mode_id")
    return with_distances.select(
        "model_id", "interval_start", mode_id, min_distance.alias("distance")
    )
