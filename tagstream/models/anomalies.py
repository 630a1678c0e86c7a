"""Anomaly detection on each model's input patterns using PCA reconstruction error."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, size, transform, when

from tagstream.functions.parsing import with_columns_evaluated_once
from tagstream.functions.vectors import dot, squared_distance
from tagstream.operators.groups import Columns, map_groups
from tagstream.operators.joins import join_dimension
from tagstream.operators.skew import find_hot_keys, salt_hot_keys
from tagstream.operators.vectors import VECTOR_WEIGHT
from tagstream.sources.workspace import materialize

# Scores below this threshold are floating-point error and are set to zero.
MIN_SCORE = 1e-9


def _scatter_matrix(features) -> Columns:
    points = np.stack(features)
    return {"scatter": (points.T @ points).reshape(1, -1)}


def principal_components(patterns: DataFrame, num_components: int) -> DataFrame:
    """Compute each model's PCA ``loadings``, with one row per input and one column per component.

    Patterns must already be centred. Hot keys are salted, so that each task computes a partial
    scatter matrix over a bounded number of rows.
    """

    def compute_loadings(scatter) -> Columns:
        total_scatter = np.sum(np.stack(scatter), axis=0)
        _, eigenvectors = np.linalg.eigh(
            total_scatter.reshape(int(np.sqrt(total_scatter.size)), -1)
        )
        return {"loadings": [eigenvectors[:, -num_components:].tolist()]}

    hot_keys = find_hot_keys(patterns, ["model_id"], VECTOR_WEIGHT)
    salted = salt_hot_keys(patterns, hot_keys, "model_id", "interval_start")
    salted = salted.select("model_id", "share", "features")
    partial_sums = map_groups(
        salted, ["model_id", "share"], _scatter_matrix, "scatter array<double>"
    )
    return map_groups(
        partial_sums.drop("share"),
        ["model_id"],
        compute_loadings,
        "loadings array<array<double>>",
    )


def anomaly_scores(
    patterns: DataFrame, num_components: int = 3, min_tags: int = 5
) -> DataFrame:
    """Score each pattern by its squared reconstruction error from its model's top components."""
    eligible_patterns = patterns.filter(
        size("features") >= max(min_tags, num_components)
    )
    loadings = materialize(principal_components(eligible_patterns, num_components))

    def project_onto(component: int) -> Column:
        return dot(
            "features", transform("loadings", lambda weights: weights[component])
        )

    projected = with_columns_evaluated_once(
        join_dimension(eligible_patterns, loadings, ["model_id"]),
        coordinates=array(*map(project_onto, range(num_components))),
    )
    reconstruction = transform("loadings", lambda weights: dot(weights, "coordinates"))
    scored = with_columns_evaluated_once(
        projected, distance=squared_distance("features", reconstruction)
    )
    score = when(col("distance") < MIN_SCORE, 0.0).otherwise(col("distance"))
    return scored.select("model_id", "interval_start", "present", score.alias("score"))
