"""Data quality reports for the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators import quality
from tagstream.operators.averages import tag_windows
from tagstream.operators.clocks import find_clock_skew_episodes
from tagstream.operators.lookback import latest_batch_time
from tagstream.operators.readings import deduplicate_with_counts
from tagstream.sources.catalog import Table
from tagstream.sources.csv_files import export_csv, read_csv
from tagstream.sources.tables import PlantTables
from tagstream.sources.workspace import new_scratch_path, unique_name


def readings_dedup(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archived readings and export them with occurrence counts as gzipped CSV."""
    readings = deduplicate_with_counts(PlantTables(spark, data_dir).fitted().archive)
    export_dir = export_dir or new_scratch_path(spark, "readings_csv")
    export_csv(readings, export_dir, gzip=True)
    return read_csv(spark, export_dir, readings.schema)


def typed_readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into a typed table and a quarantine, and return their union.

    The quarantine files preserve the raw text.
    """
    archive = PlantTables(spark, data_dir).archive
    typed_dir, quarantine_dir = quality.write_typed_and_rejected(
        archive, new_scratch_path(spark, "readings")
    )
    typed_table = Table(spark, unique_name("typed_readings"), typed_dir).create(
        quality.TYPED_READING_SCHEMA
    )
    rejected = spark.read.schema(quality.REJECTED_READING_SCHEMA).parquet(
        quarantine_dir
    )
    return typed_table.read().unionByName(
        rejected.drop(*quality.RAW_TEXT_COLUMNS), allowMissingColumns=True
    )


def tag_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, future-dated and low-confidence readings per tag and day."""
    return quality.compute_daily_quality(PlantTables(spark, data_dir).archive)


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each past batch to reveal outages, backlogs and batches ingested twice."""
    return quality.profile_batches(PlantTables(spark, data_dir).archive)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tag's arrival lag and count the readings that arrive too late for its window."""
    plant = PlantTables(spark, data_dir)
    return quality.profile_arrival_lags(
        plant.archive, tag_windows(plant.description, classes=None)
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where a tag has conflicting readings, which all count toward its averages."""
    return quality.find_conflicting_readings(PlantTables(spark, data_dir).archive)


def clock_offset_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a device's clock ran ahead, ran behind or was reset."""
    return find_clock_skew_episodes(PlantTables(spark, data_dir).archive)


def silent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped tags with no numeric reading in the last four hours."""
    plant = PlantTables(spark, data_dir)
    return quality.find_silent_tags(
        plant.archive, plant.mapping, latest_batch_time(plant.archive)
    )
