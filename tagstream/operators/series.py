"""Time series operators over device time: time-weighted averages, resampling and flatlines.

Readings are first aggregated to one point per second, then partitioned by day for sorting. No task
has to sort more than a day's worth of seconds per tag, regardless of its reporting frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tagstream.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    ceil_to_multiple,
    floor_to_multiple,
    hour_start_seconds,
    steps,
)
from tagstream.operators.readings import (
    filter_numeric_values,
    get_distinct_observations,
    filter_valid_device_times,
)

MAX_GAP_MINUTES = 240


def _build_segments(archive: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Pair each per-second point with the next. ``next_second`` is null if the gap is too long."""
    max_gap_seconds = max_gap_minutes * MINUTE
    second = col("second")
    mean_value = avg("value_number").alias("level")
    points = (
        get_distinct_observations(archive).groupBy("tagname", "second").agg(mean_value)
    )
    # Overlap the daily partitions so that a day's last point can find the next point with lead().
    days = steps(floor_to_multiple(second - max_gap_seconds, DAY), second, DAY)
    day_window = Window.partitionBy("tagname", "day").orderBy("second")
    next_second = lead("second").over(day_window)
    return (
        points.withColumn("day", explode(days))
        .withColumns(
            {
                "next_second": when(
                    next_second - second <= max_gap_seconds, next_second
                ),
                "next_level": lead("level").over(day_window),
            }
        )
        .filter(col("day") == floor_to_multiple(second, DAY))
    )


def compute_time_weighted_averages(
    archive: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Compute the mean per tag and clock hour, weighting each value by its duration in seconds."""
    hours = steps(
        hour_start_seconds(timestamp_seconds("second")), col("next_second") - 1, HOUR
    )
    hourly_segments = _build_segments(archive, max_gap_minutes).withColumn(
        "clock_hour", explode(hours)
    )
    duration = least("next_second", col("clock_hour") + HOUR) - greatest(
        "second", "clock_hour"
    )
    return hourly_segments.groupBy(
        "tagname", timestamp_seconds("clock_hour").alias("hour_start")
    ).agg(
        F.sum(duration).alias("covered_seconds"),
        (F.sum(duration * col("level")) / F.sum(duration)).alias("avg"),
    )


def resample(
    archive: DataFrame,
    step_seconds: int = MINUTE,
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Resample each tag to a regular grid of forward-filled (``held``) and ``interpolated`` values.

    Interpolation is linear. Gaps longer than ``max_gap_minutes`` are not filled.
    """
    second, value = col("second"), col("level")
    segment_end = coalesce(col("next_second") - 1, second)
    grid = explode(
        steps(ceil_to_multiple(second, step_seconds), segment_end, step_seconds)
    )
    age_seconds = col("grid") - second
    value_delta = (
        (col("next_level") - value) * age_seconds / (col("next_second") - second)
    )
    return (
        _build_segments(archive, max_gap_minutes)
        .withColumn("grid", grid)
        .select(
            "tagname",
            timestamp_seconds("grid").alias("grid_time"),
            value.alias("held"),
            when(age_seconds == 0, value)
            .otherwise(value + value_delta)
            .alias("interpolated"),
            age_seconds.alias("age_seconds"),
        )
    )


def _merge_adjacent_runs(
    runs: DataFrame, partition_cols: list[str], continues_previous: Column
) -> DataFrame:
    """Merge each run into the preceding one where ``continues_previous`` is true."""
    window = Window.partitionBy(*partition_cols).orderBy("run_start")
    is_new_run = when(continues_previous, 0).otherwise(1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumn("opens", is_new_run)
        .withColumn("run", F.sum("opens").over(cumulative_window))
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("points").alias("points"),
            F.min("value_number").alias("value_number"),
            bool_or("opens_day").alias("opens_day"),
            bool_or("closes_day").alias("closes_day"),
        )
    )


def detect_flatlines(
    archive: DataFrame, min_points: int = 5, min_minutes: int = 30
) -> DataFrame:
    """Find runs where a tag's value is constant for at least ``min_points`` and ``min_minutes``."""
    unique_value = when(
        F.min("value_number") == F.max("value_number"), F.min("value_number")
    )
    readings = filter_valid_device_times(filter_numeric_values(archive))
    values_by_time = readings.groupBy("tagname", "device_time").agg(
        unique_value.alias("value_number")
    )
    day_window = Window.partitionBy("tagname", "day").orderBy("run_start")
    points = values_by_time.select(
        "tagname",
        floor_to_multiple(unix_seconds("device_time"), DAY).alias("day"),
        col("device_time").alias("run_start"),
        col("device_time").alias("run_end"),
        lit(1).alias("points"),
        "value_number",
    ).withColumns(
        {
            "opens_day": lag("run_start").over(day_window).isNull(),
            "closes_day": lead("run_start").over(day_window).isNull(),
        }
    )
    duration = unix_seconds("run_end") - unix_seconds("run_start")
    is_flatline = (col("points") >= min_points) & (duration >= min_minutes * MINUTE)
    is_flatline &= col("value_number").isNotNull()

    def equals_previous_value(window) -> Column:
        return col("value_number") == lag("value_number").over(window)

    # Only a day's first and last runs can cross a day boundary, so drop the short runs between them.
    daily_runs = _merge_adjacent_runs(
        points, ["tagname", "day"], equals_previous_value(day_window)
    )
    candidate_runs = daily_runs.filter(
        is_flatline | col("opens_day") | col("closes_day")
    )
    tag_window = Window.partitionBy("tagname").orderBy("run_start")
    merged_runs = _merge_adjacent_runs(
        candidate_runs,
        ["tagname"],
        col("opens_day") & equals_previous_value(tag_window),
    )
    return merged_runs.filter(is_flatline).drop("run", "opens_day", "closes_day")
