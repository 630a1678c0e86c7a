"""Summaries and diagnostics of each tag's values."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators import outliers, series, summaries
from tagstream.operators.lookback import latest_batch_time
from tagstream.sources.tables import PlantTables


def tag_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's count, mean and range by hour, day, month, year and overall."""
    return summaries.compute_calendar_rollup(PlantTables(spark, data_dir).archive)


def confidence_weighted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence-weighted and unweighted hourly means."""
    return summaries.compute_confidence_weighted_averages(
        PlantTables(spark, data_dir).archive
    )


def tag_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each tag's distribution drift between the last four hours and its earlier values."""
    archive = PlantTables(spark, data_dir).archive
    return summaries.compute_distribution_drift(archive, latest_batch_time(archive))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's operating range from approximate quantiles of all its values."""
    return summaries.estimate_value_quantiles(PlantTables(spark, data_dir).archive)


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings and tags per hour and lookback window to size the snapshot job."""
    return summaries.estimate_distinct_counts(PlantTables(spark, data_dir).archive)


def approx_chatty_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume tag IDs that account for at least 0.5% of a day's archive rows."""
    return summaries.find_high_volume_tags(PlantTables(spark, data_dir).archive)


def time_weighted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means weighted by each value's duration, so that bursts don't dominate."""
    return series.compute_time_weighted_averages(PlantTables(spark, data_dir).archive)


def minute_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each tag to a one-minute grid using both forward fill and linear interpolation."""
    return series.resample(PlantTables(spark, data_dir).archive)


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors: runs of five or more identical values spanning at least 30 minutes."""
    return series.detect_flatlines(PlantTables(spark, data_dir).archive)


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values more than four standard deviations from their tag's trailing four-hour mean."""
    return outliers.detect_spikes(PlantTables(spark, data_dir).fitted().archive)


def clipped_tag_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's baseline level and spread, clipping outliers until none remain."""
    return outliers.compute_clipped_baselines(PlantTables(spark, data_dir).archive)
