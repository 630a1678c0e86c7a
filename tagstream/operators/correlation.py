"""Correlate a model's inputs with each other and with its laboratory results."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from tagstream.functions.clock import DAY, MICROS, MINUTE, floor_to_multiple, steps
from tagstream.functions.parsing import is_finite
from tagstream.operators.groups import Columns, map_groups_at_once
from tagstream.operators.joins import fan_out, join_dimension, salted_join
from tagstream.operators.mapping import filter_listed_tags
from tagstream.operators.moments import offset_times_by_group, compute_range_moments
from tagstream.operators.readings import get_valid_measurements
from tagstream.operators.vectors import VECTOR_WEIGHT, to_vectors
from tagstream.schemas import WINDOW_CLASSES
from tagstream.sources.workspace import materialize

MIN_PAIRS = 3

# Number of time series intervals packed into one row.
_INTERVALS_PER_CHUNK = 144

# A series whose range is at most this fraction of its magnitude is constant up to floating-point error.
FLAT_TOLERANCE = 1e-9


def varies(column: str) -> Column:
    """Return an aggregate that checks whether a series varies by more than ``FLAT_TOLERANCE`` allows."""
    return F.max(column) - F.min(column) > FLAT_TOLERANCE * F.max(F.abs(column))


def pearson(left: str, right: str) -> Column:
    """Return a Pearson correlation aggregate, null where ``corr`` would divide by zero or rounding error."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        varies(left) & varies(right), try_divide(covar_pop(left, right), stddev_product)
    )


def input_correlations(
    archive: DataFrame, model_tags: DataFrame, interval_minutes: int = 10
) -> DataFrame:
    """Correlate each pair of a model's tags, using their means per device-time interval.

    Pairs are built by self-joining the small inputs table rather than the readings, and a pair shared
    by several models is computed once. Each series is joined in chunks of many intervals per row.
    """
    interval = floor(unix_seconds("device_time") / (interval_minutes * MINUTE)).alias(
        "interval"
    )
    means = (
        get_valid_measurements(filter_listed_tags(archive, model_tags))
        .groupBy("tagname", interval)
        .agg(avg("value_number").alias("feature"))
    )
    vector_entries = means.select(
        "tagname",
        floor_to_multiple(col("interval"), _INTERVALS_PER_CHUNK).alias("stretch"),
        pmod("interval", _INTERVALS_PER_CHUNK).cast("int").alias("position"),
        lit(_INTERVALS_PER_CHUNK).alias("width"),
        "feature",
    )
    series = materialize(to_vectors(vector_entries, ["tagname", "stretch"]))
    inputs = model_tags.select("model_id", "tagname").distinct()
    inputs_a = inputs.toDF("model_id", "tag_a")
    inputs_b = inputs.toDF("model_id", "tag_b")
    model_pairs = materialize(
        join_dimension(inputs_a, inputs_b, ["model_id"]).filter("tag_a < tag_b")
    )
    distinct_pairs = model_pairs.select("tag_a", "tag_b").distinct()
    left = fan_out(
        series.toDF("tag_a", "stretch", "a"), distinct_pairs, ["tag_a"], by="stretch"
    )
    right = series.toDF("tag_b", "stretch", "b")
    correlations = (
        salted_join(left, right, ["tag_b", "stretch"], weight=VECTOR_WEIGHT)
        .select("tag_a", "tag_b", inline(arrays_zip("a", "b")))
        .filter(col("a").isNotNull() & col("b").isNotNull())
        .groupBy("tag_a", "tag_b")
        .agg(count("*").alias("intervals"), pearson("a", "b").alias("correlation"))
        .filter(col("intervals") >= MIN_PAIRS)
    )
    return model_pairs.join(correlations, ["tag_a", "tag_b"]).select(
        "model_id", "tag_a", "tag_b", "intervals", "correlation"
    )


def trailing_means_at(
    readings: DataFrame, queries: DataFrame, window_minutes: Sequence[int]
) -> DataFrame:
    """Compute trailing ``means`` over ``window_minutes`` per distinct ``tagname`` and ``micros`` queried.

    ``readings`` has columns ``tagname``, ``second`` and ``value_number``. Window bounds are inclusive,
    and an empty window yields null. Each group holds the per-second aggregates for one tag and day,
    plus the earlier ones needed by windows that start before that day.
    """
    max_window_seconds = max(window_minutes) * MINUTE
    days = steps(
        floor_to_multiple(col("second"), DAY), col("second") + max_window_seconds, DAY
    )
    per_second = readings.groupBy("tagname", "second").agg(
        count("*").alias("n"), avg("value_number").alias("mean")
    )
    data_points = per_second.select(
        "tagname",
        explode(days).alias("day"),
        (col("second") * MICROS).alias("micros"),
        "n",
        "mean",
    )
    query_day = (floor_to_multiple(col("micros"), DAY * MICROS) / MICROS).cast("long")
    query_points = queries.select(
        "tagname", query_day, "micros", lit(0), lit(0.0)
    ).distinct()

    def compute_means(group, micros, n, mean) -> Columns:
        time_axis = offset_times_by_group(group, micros, max_window_seconds * MICROS)
        is_data = n > 0
        times = time_axis[is_data]
        window_ends = time_axis[~is_data]
        window_starts = (
            window_ends[:, None] - np.array(window_minutes) * MINUTE * MICROS
        )
        start = np.searchsorted(times, window_starts.ravel())
        stop = np.searchsorted(times, window_ends, side="right").repeat(
            len(window_minutes)
        )
        moments = np.stack([n[is_data], mean[is_data], np.zeros(len(times))])
        window_counts, window_means, _ = compute_range_moments(moments, start, stop)
        means = np.where(window_counts > 0, window_means, np.nan).reshape(
            window_starts.shape
        )
        return {"group": group[~is_data], "micros": micros[~is_data], "means": means}

    schema = "micros long, means array<double>"
    return map_groups_at_once(
        data_points.union(query_points),
        ["tagname", "day"],
        compute_means,
        schema,
        ["micros"],
    )


def window_correlations(
    samples: DataFrame,
    archive: DataFrame,
    model_tags: DataFrame,
    window_minutes: Sequence[int] = WINDOW_CLASSES,
) -> DataFrame:
    """Correlate each tag's trailing mean with the assay, per model and window length."""
    # Device times are whole seconds, so timestamps strictly within one second match the same readings.
    sample_micros = unix_micros("sampled_at")
    micros = floor_to_multiple(sample_micros, MICROS) + least(
        pmod(sample_micros, MICROS), lit(1)
    )
    assays = samples.select("model_id", micros.alias("micros"), "assay")
    assays = assays.filter(is_finite(col("assay")))
    queries = join_dimension(
        assays, model_tags.select("model_id", "tagname").distinct(), ["model_id"]
    )

    readings = get_valid_measurements(filter_listed_tags(archive, model_tags))
    readings = readings.withColumn("second", unix_seconds("device_time"))
    windows = arrays_zip(
        lit(list(window_minutes)).alias("windowsec"), col("means").alias("mean")
    )
    return (
        queries.join(
            trailing_means_at(readings, queries, window_minutes), ["tagname", "micros"]
        )
        .select("model_id", "tagname", "assay", inline(windows))
        .filter(col("mean").isNotNull())
        .groupBy("model_id", "tagname", "windowsec")
        .agg(count("*").alias("pairs"), pearson("mean", "assay").alias("correlation"))
        .filter(col("pairs") >= MIN_PAIRS)
    )
