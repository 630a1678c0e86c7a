"""Exact and approximate summaries of the archive, per tag and per hour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_trunc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from tagstream.functions.clock import (
    MICROS,
    MINUTE,
    instant,
    partition_date,
    partition_start,
)
from tagstream.functions.parsing import to_number, with_columns_evaluated_once
from tagstream.operators.joins import join_dimension
from tagstream.operators.lookback import explode_lookback_hours
from tagstream.operators.readings import (
    deduplicate_keep_earliest,
    get_valid_measurements,
    filter_numeric_values,
    reading_hash,
)
from tagstream.operators.skew import find_hot_keys, with_running_totals
from tagstream.schemas import PARTITION_COLUMNS
from tagstream.sources.workspace import materialize

GRAINS = ("hour", "day", "month", "year")

# Quantile sketch rank error is at most 1/1000. HyperLogLog error with 2**15 buckets is about 0.5%.
QUANTILE_ACCURACY = 1000
SKETCH_BITS = 15


def _device_hour() -> Column:
    return date_trunc("hour", "device_time").alias("hour_start")


def compute_calendar_rollup(archive: DataFrame) -> DataFrame:
    """Roll up hourly aggregates to count, mean, min and max per tag at each device time ``grain``."""
    hourly_stats = (
        get_valid_measurements(archive)
        .groupBy("tagname", _device_hour())
        .agg(
            count("*").alias("n"),
            F.sum("value_number").alias("total"),
            F.min("value_number").alias("low"),
            F.max("value_number").alias("high"),
        )
    )
    period_starts = {grain: date_trunc(grain, "hour_start") for grain in GRAINS} | {
        "all": instant(None)
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_stats.select("*", inline(array(*periods)))
        .groupBy("tagname", "grain", "period_start")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("avg"),
            F.min("low").alias("value_min"),
            F.max("high").alias("value_max"),
        )
    )


def compute_confidence_weighted_averages(archive: DataFrame) -> DataFrame:
    """Compute unweighted and confidence-weighted hourly means per tag.

    A confidence that is non-numeric or outside the range 0 to 100 gets a weight of 0.
    """
    readings = with_columns_evaluated_once(
        get_valid_measurements(archive), trust=to_number("confidence")
    )
    weight = when(col("trust").between(0, 100), col("trust")).otherwise(0.0)
    return readings.groupBy("tagname", _device_hour()).agg(
        count("*").alias("n"),
        count_if(weight > 0).alias("trusted_n"),
        avg("value_number").alias("avg"),
        try_divide(F.sum(weight * col("value_number")), F.sum(weight)).alias(
            "weighted_avg"
        ),
    )


def compute_distribution_drift(
    archive: DataFrame, as_of: datetime | None, lookback_minutes: int = 240
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each tag's recent and earlier values."""
    age_micros = unix_micros(instant(as_of)) - unix_micros("processed_at")
    is_recent = age_micros <= lookback_minutes * MINUTE * MICROS
    histogram = (
        filter_numeric_values(deduplicate_keep_earliest(archive))
        .groupBy("tagname", "value_number")
        .agg(count_if(is_recent).alias("recent"), count_if(~is_recent).alias("earlier"))
    )
    hot_keys = find_hot_keys(archive, ["tagname"])
    cumulative_counts = with_running_totals(
        histogram, "tagname", "value_number", ["recent", "earlier"], hot_keys
    )

    def empirical_cdf(period: str) -> Column:
        return col(f"{period}_so_far") / col(f"{period}_total")

    def mean(period: str) -> Column:
        return F.sum(col(period) * col("value_number")) / F.sum(period)

    return (
        cumulative_counts.filter((col("recent_total") > 0) & (col("earlier_total") > 0))
        .groupBy("tagname")
        .agg(
            F.sum("recent").alias("recent_n"),
            F.sum("earlier").alias("earlier_n"),
            mean("recent").alias("recent_avg"),
            mean("earlier").alias("earlier_avg"),
            F.max(F.abs(empirical_cdf("recent") - empirical_cdf("earlier"))).alias(
                "distance"
            ),
        )
    )


def estimate_value_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate each tag's 1st, 50th and 99th percentiles, alongside its exact count, min and max."""
    quantiles = percentile_approx("value_number", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    return (
        filter_numeric_values(archive)
        .groupBy("tagname")
        .agg(
            count("*").alias("n"),
            F.min("value_number").alias("value_min"),
            quantiles[0].alias("p01"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p99"),
            F.max("value_number").alias("value_max"),
        )
    )


def estimate_distinct_counts(archive: DataFrame) -> DataFrame:
    """Estimate distinct readings and tags per partition, and distinct readings over five hours.

    Only HyperLogLog sketches are shuffled. The five-hour estimate unions the hourly sketches.
    """
    # The sketch ignores empty strings, so hash the tag name to make sure an empty name is counted.
    tag_hash = when(col("tagname").isNotNull(), xxhash64("tagname"))
    hourly_sketches = (
        archive.select(
            *PARTITION_COLUMNS, reading_hash().alias("reading"), tag_hash.alias("tag")
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("reading", SKETCH_BITS).alias("sketch"),
            hll_sketch_estimate(hll_sketch_agg("tag", SKETCH_BITS)).alias("tags"),
        )
        .withColumn("clock_hour", unix_seconds(partition_start()))
    )

    def current_hour_value(column: Column) -> Column:
        return F.max(when(col("age") == 0, column))

    return (
        explode_lookback_hours(hourly_sketches)
        .groupBy(timestamp_seconds("clock_hour").alias("hour_start"))
        .agg(
            current_hour_value(col("row_count")).alias("row_count"),
            current_hour_value(hll_sketch_estimate("sketch")).alias("readings"),
            current_hour_value(col("tags")).alias("tags"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("span_readings"),
        )
        .filter(col("row_count").isNotNull())
    )


def find_high_volume_tags(archive: DataFrame, per_mille: int = 5) -> DataFrame:
    """Find tag ids that account for at least ``per_mille`` thousandths of a day's rows.

    Partial aggregation before the shuffle makes exact counts as cheap as a frequency sketch.
    """
    processed_date = partition_date().alias("processed_date")
    id_counts = archive.groupBy(processed_date, "tagno").agg(
        count("*").alias("estimated_rows")
    )
    daily_totals = archive.groupBy(processed_date).agg(count("*").alias("day_rows"))
    return (
        join_dimension(id_counts, materialize(daily_totals), ["processed_date"])
        .filter(col("estimated_rows") * 1000 >= col("day_rows") * per_mille)
        .select("processed_date", "tagno", "estimated_rows", "day_rows")
    )
