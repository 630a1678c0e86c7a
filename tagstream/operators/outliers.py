"""Per-tag outlier detection: rolling z-score spikes and sigma-clipped baselines."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    stddev_pop,
    timestamp_seconds,
    var_pop,
)

from tagstream.functions.clock import DAY, MINUTE, floor_to_multiple, steps
from tagstream.functions.parsing import is_finite
from tagstream.operators.groups import Columns, map_groups, map_groups_at_once
from tagstream.operators.joins import join_dimension
from tagstream.operators.moments import offset_times_by_group, compute_range_moments
from tagstream.operators.readings import (
    deduplicate_readings,
    filter_numeric_values,
    get_distinct_observations,
)
from tagstream.operators.skew import find_hot_keys, split_by_hot_keys
from tagstream.sources.workspace import materialize

# A value exactly on the threshold is not an outlier. Such ties are common (e.g. one value among nine
# equal ones), so this tolerance keeps floating-point error from deciding the result.
_TIE_MARGIN = 1 + 1e-12


def _summarize_observations(
    observations: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Aggregate hot tags per second, and keep one row per observation for all other tags."""

    def summarize_per_row(df: DataFrame) -> DataFrame:
        return df.select("tagname", "second", col("value_number").alias("mean"))

    def summarize_per_second(df: DataFrame) -> DataFrame:
        return df.groupBy("tagname", "second").agg(
            F.count("*").alias("n"),
            avg("value_number").alias("mean"),
            (var_pop("value_number") * F.count("*")).alias("squares"),
            F.min("value_number").alias("low"),
            F.max("value_number").alias("high"),
        )

    regular_df, hot_df = (
        (observations, observations.limit(0))
        if hot_keys is None
        else split_by_hot_keys(observations, hot_keys, "tagname")
    )
    return summarize_per_second(hot_df).unionByName(
        summarize_per_row(regular_df), allowMissingColumns=True
    )


def detect_spikes(
    archive: DataFrame,
    lookback_minutes: int = 240,
    num_stddevs: float = 4.0,
    min_history: int = 10,
) -> DataFrame:
    """Find observations more than ``num_stddevs`` standard deviations from the rolling mean.

    The statistics cover the preceding ``lookback_minutes``. Rows are grouped by tag and day, along
    with the lookback history for that day. Hot tags are pre-aggregated per second, and the flagged
    seconds are then joined back to their observations.
    """
    lookback_seconds = lookback_minutes * MINUTE
    threshold = num_stddevs * _TIE_MARGIN
    hot_keys = find_hot_keys(archive, ["tagname"])
    observations = (
        get_distinct_observations(archive)
        if hot_keys is None
        else materialize(get_distinct_observations(archive))
    )
    summaries = _summarize_observations(observations, hot_keys)
    observation_day = floor_to_multiple(col("second"), DAY)
    summaries_by_day = summaries.withColumn(
        "day", explode(steps(observation_day, col("second") + lookback_seconds, DAY))
    )

    def find_spike_seconds(group, second, n, mean, squares, low, high, own) -> Columns:
        is_unaggregated = np.isnan(n)
        moments = np.stack(
            [
                np.where(is_unaggregated, 1, n),
                mean,
                np.where(is_unaggregated, 0, squares),
            ]
        )
        time_axis = offset_times_by_group(group, second, lookback_seconds)
        start = np.searchsorted(time_axis, time_axis - lookback_seconds)
        stop = np.searchsorted(time_axis, time_axis)
        history_count, history_mean, history_m2 = compute_range_moments(
            moments, start, stop
        )
        history_stddev = np.sqrt(history_m2 / (history_count - 1))
        max_deviation = np.where(
            is_unaggregated,
            np.abs(mean - history_mean),
            np.maximum(history_mean - low, high - history_mean),
        )
        is_spike = (
            own
            & (history_count >= min_history)
            & (history_m2 > 0)
            & (max_deviation > threshold * history_stddev)
        )
        return {
            "group": group[is_spike],
            "second": second[is_spike],
            "value_number": np.where(is_unaggregated, mean, np.nan)[is_spike],
            "history_n": history_count[is_spike].astype(np.int64),
            "history_avg": history_mean[is_spike],
            "history_sd": history_stddev[is_spike],
        }

    spikes = map_groups_at_once(
        summaries_by_day.withColumn("own", col("day") == observation_day),
        ["tagname", "day"],
        find_spike_seconds,
        "second long, value_number double, history_n long, history_avg double, history_sd double",
        order=["second", "mean"],
    )
    if hot_keys is not None:
        confirmed_spikes, flagged_seconds = split_by_hot_keys(
            materialize(spikes), hot_keys, "tagname"
        )
        candidates = join_dimension(
            observations, flagged_seconds.drop("value_number"), ["tagname", "second"]
        )
        exceeds_threshold = F.abs(
            col("value_number") - col("history_avg")
        ) > threshold * col("history_sd")
        spikes = confirmed_spikes.unionByName(candidates.filter(exceeds_threshold))
    return spikes.select(
        "tagname",
        timestamp_seconds("second").alias("device_time"),
        "value_number",
        "history_n",
        "history_avg",
        "history_sd",
    )


def _sigma_clip_in_tasks(values: DataFrame, threshold: float) -> DataFrame:
    """Sigma-clip each tag to convergence in a single task, using its value counts."""

    def sigma_clip(value_number, count) -> Columns:
        total_count, iterations = count.sum(), 0
        while True:
            reference_value = value_number[len(value_number) // 2]
            mean_offset = np.average(value_number - reference_value, weights=count)
            deviation = np.abs(value_number - reference_value - mean_offset)
            stddev = np.sqrt(np.average(deviation**2, weights=count))
            is_outlier = deviation > threshold * stddev
            if stddev == 0 or not is_outlier.any():
                break
            value_number = value_number[~is_outlier]
            count = count[~is_outlier]
            iterations = iterations + 1
        return {
            "n": [total_count],
            "kept_n": [count.sum()],
            "avg": [reference_value + mean_offset],
            "sd": [stddev],
            "rounds": [iterations],
        }

    return map_groups(
        values.groupBy("tagname", "value_number").count(),
        ["tagname"],
        sigma_clip,
        "n long, kept_n long, avg double, sd double, rounds int",
        order=["value_number"],
    )


def _sigma_clip_across_tasks(values: DataFrame, threshold: float) -> DataFrame:
    """Sigma-clip hot tags by iterative aggregation. A tag's retained values always form a range."""
    value = col("value_number")
    remaining = values.withColumn("n", lit(None).cast("long"))
    converged, iterations = None, 0
    while True:
        allowed_deviation = threshold * stddev_pop(value)
        lower_bound = avg(value) - allowed_deviation
        upper_bound = avg(value) + allowed_deviation
        has_outliers = (F.min(value) < lower_bound) | (F.max(value) > upper_bound)
        state = remaining.groupBy("tagname").agg(
            coalesce(F.max("n"), F.count("*")).alias("n"),
            F.count("*").alias("kept_n"),
            avg(value).alias("avg"),
            stddev_pop(value).alias("sd"),
            lit(iterations).alias("rounds"),
            greatest(F.min(value), lower_bound).alias("low"),
            least(F.max(value), upper_bound).alias("high"),
            (
                is_finite(upper_bound - lower_bound)
                & (allowed_deviation > 0)
                & has_outliers
            ).alias("shrinks"),
        )
        state = materialize(
            state if converged is None else state.unionByName(converged)
        )
        active = state.filter("shrinks")
        converged = state.filter("not shrinks")
        if active.isEmpty():
            return state.drop("low", "high", "shrinks")
        # Safe to broadcast: one row per hot tag, and ``find_hot_keys`` caps their number.
        bounds = broadcast(active.select("tagname", "n", "low", "high"))
        remaining = values.join(bounds, "tagname").filter(
            "value_number BETWEEN low AND high"
        )
        iterations += 1


def compute_clipped_baselines(
    archive: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each tag's mean and standard deviation after sigma clipping to convergence."""
    threshold = num_stddevs * _TIE_MARGIN
    values = filter_numeric_values(deduplicate_readings(archive)).select(
        "tagname", "value_number"
    )
    hot_keys = find_hot_keys(archive, ["tagname"])
    if hot_keys is None:
        return _sigma_clip_in_tasks(values, threshold)
    regular_df, hot_df = split_by_hot_keys(materialize(values), hot_keys, "tagname")
    hot_baselines = _sigma_clip_across_tasks(materialize(hot_df), threshold)
    return _sigma_clip_in_tasks(regular_df, threshold).unionByName(hot_baselines)
