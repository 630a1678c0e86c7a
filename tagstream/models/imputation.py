"""Impute a model's missing inputs from its other tags and from neighbouring intervals."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, pmod, timestamp_seconds, unix_seconds, when

from tagstream.functions.clock import DAY, floor_to_multiple
from tagstream.functions.parsing import is_finite
from tagstream.models.patterns import INTERVAL_SECONDS, distinct_inputs, interval_cells
from tagstream.models.ridge import FAULT_DEVIATIONS, robust_scaling
from tagstream.operators.groups import Columns, map_groups
from tagstream.operators.joins import fan_out, join_dimension
from tagstream.sources.workspace import materialize

# Each model is refitted per period, to track drift in the plant and to bound the work per task.
PERIOD_SECONDS = 28 * DAY

_PENALTY = 1.0


def _interpolate_from_neighbours(times: np.ndarray, series: np.ndarray) -> np.ndarray:
    """Interpolate each value of one tag from its nearest observed neighbours (leave-one-out)."""
    is_observed = ~np.isnan(series)
    observed_times = times[is_observed]
    values = np.append(series[is_observed], 0.0)
    prev_idx = np.searchsorted(observed_times, times) - 1
    next_idx = np.searchsorted(observed_times, times, side="right")
    padded_times = np.append(observed_times, np.inf)
    weights = 1 / np.abs(
        np.stack([padded_times[prev_idx], padded_times[next_idx]]) - times
    )
    weighted_sum = weights[0] * values[prev_idx] + weights[1] * values[next_idx]
    return np.nan_to_num(weighted_sum / weights.sum(axis=0))


def _impute_period(second, slot, cell) -> Columns | None:
    """Impute the missing values of one model and period. ``cell`` is NaN for held-out values.

    Interpolation gives an initial estimate. Each tag's residuals are then regressed on the other
    tags' residuals in the same interval, and on how its estimate deviates from their level.
    """
    is_observed = ~np.isnan(cell)
    if not is_observed.any():
        return None
    times, row_idx = np.unique(second, return_inverse=True)
    slots, col_idx = np.unique(slot[is_observed], return_inverse=True)
    matrix = np.full((len(times), len(slots)), np.nan)
    matrix[row_idx[is_observed], col_idx] = cell[is_observed]

    center, scale = robust_scaling(matrix)
    scaled = (matrix - center) / np.where(scale > 0, scale, 1.0)
    scaled[~(np.abs(scaled) <= FAULT_DEVIATIONS)] = np.nan

    interpolated = np.column_stack(
        [_interpolate_from_neighbours(times, series) for series in scaled.T]
    )
    residuals = np.nan_to_num(scaled - interpolated)
    estimates = interpolated.copy()
    for tag_idx, is_valid in enumerate(~np.isnan(scaled.T)):
        is_other_tag = np.arange(len(slots)) != tag_idx
        features = np.column_stack([residuals[:, is_other_tag], interpolated])
        gram = features[is_valid].T @ features[is_valid] + _PENALTY * np.eye(
            features.shape[1]
        )
        estimates[:, tag_idx] += features @ np.linalg.solve(
            gram, features[is_valid].T @ residuals[is_valid, tag_idx]
        )

    missing_rows, missing_cols = np.nonzero(np.isnan(matrix))
    imputed = (center + scale * estimates)[missing_rows, missing_cols]
    return {
        "second": times[missing_rows],
        "slot": slots[missing_cols],
        "estimate": imputed,
    }


def every_tenth_cell() -> Column:
    """Return a holdout predicate for every tenth interval, staggered across a model's tags."""
    return pmod(col("second") / INTERVAL_SECONDS + col("slot"), 10) == 0


def impute_missing(
    archive: DataFrame, model_tags: DataFrame, hidden: Column | None = None
) -> DataFrame:
    """Impute a model's missing inputs in intervals where at least one of its inputs has a value.

    Values matching ``hidden`` are held out and imputed too, with the true value in ``actual``.
    ``baseline`` is the mean of the tag's interval means, excluding those held out.
    """
    second = unix_seconds("interval_start").alias("second")
    interval_means = interval_cells(archive, model_tags).select(
        "tagname", second, "cell"
    )
    observed_value = col("cell") if hidden is None else when(~hidden, col("cell"))
    inputs = fan_out(
        interval_means, distinct_inputs(model_tags), ["tagname"], by="second"
    )
    inputs = materialize(inputs.withColumn("visible", observed_value))

    period = floor_to_multiple(col("second"), PERIOD_SECONDS).alias("period")
    estimates = map_groups(
        inputs.select(
            "model_id", period, "second", "slot", col("visible").alias("cell")
        ),
        ["model_id", "period"],
        _impute_period,
        "second long, slot int, estimate double",
    )

    baseline = avg("visible").alias("baseline")
    baselines = inputs.groupBy("model_id", "tagname", "slot").agg(baseline)
    intervals = inputs.select("model_id", "second").distinct()
    join_keys = ["model_id", "slot", "second"]
    estimate = when(is_finite(col("estimate")), col("estimate")).otherwise(
        col("baseline")
    )
    return (
        join_dimension(
            intervals, baselines.filter(col("baseline").isNotNull()), ["model_id"]
        )
        .join(inputs.drop("tagname"), join_keys, "left")
        .filter(col("visible").isNull())
        .join(estimates, join_keys, "left")
        .select(
            "model_id",
            "tagname",
            timestamp_seconds("second").alias("interval_start"),
            col("cell").alias("actual"),
            "baseline",
            estimate.alias("estimate"),
        )
    )
