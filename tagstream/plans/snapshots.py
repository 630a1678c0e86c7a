"""Jobs that compute current and historical trailing averages and model inputs from the archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagstream.functions.parsing import to_processed_at
from tagstream.operators.averages import (
    join_readings_to_averages,
    diagnose_missing_inputs,
    tag_windows,
    trailing_averages,
)
from tagstream.operators.batches import (
    BatchCalendar,
    batch_times,
    last_batch_of_each_hour,
)
from tagstream.operators.lookback import (
    latest_batch_time,
    latest_lookback,
    lookback_coverage,
    filter_reachable_partitions,
)
from tagstream.operators.mapping import filter_listed_tags
from tagstream.operators.replay import (
    backfill_changes,
    class_fill_rates,
    late_corrections,
    replay_averages,
    tag_coverage,
)
from tagstream.operators.snapshot import (
    DAY_COLUMNS,
    only_tags,
    replay_snapshots,
    snapshot_at,
    snapshot_schema,
)
from tagstream.operators.vectors import model_vectors, sample_vectors, tag_features
from tagstream.schemas import (
    ARCHIVE_DATA_SCHEMA,
    DATA_COLUMNS,
    LOOKBACK_CLASS,
    WINDOW_CLASSES,
)
from tagstream.sources.archive import Archive
from tagstream.sources.catalog import Table
from tagstream.sources.csv_files import export_csv, read_csv
from tagstream.sources.model_tables import ModelTables
from tagstream.sources.tables import WANTED_TAGS, PlantTables
from tagstream.sources.workspace import new_scratch_path
from tagstream.streaming.playback import split_by_time


def archive_wide_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest batch's wide snapshot from the hourly partitions to the model input table.

    The table's columns are sorted alphabetically, which is safe as the write resolves them by name.
    """
    plant = PlantTables(spark, data_dir)
    as_of = latest_batch_time(plant.archive)
    archive = Archive.copy_of(filter_reachable_partitions(plant.archive, as_of))
    schema = snapshot_schema(WANTED_TAGS)
    table = Table.in_scratch(spark, "snapshots")
    table.create(StructType(sorted(schema, key=lambda field: field.name)))

    table.append(
        snapshot_at(archive.read_recent(), plant.description, WANTED_TAGS, as_of)
    )
    return table.read(schema.names)


def fixed_clock_snapshot_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 12, 31, 12, 30, tzinfo=UTC),
    export_dir: str | None = None,
) -> DataFrame:
    """Export the point-in-time wide snapshot at ``as_of`` to CSV."""
    plant = PlantTables(spark, data_dir)
    export_dir = export_dir or new_scratch_path(spark, "snapshot_csv")
    export_csv(
        snapshot_at(plant.archive, plant.description, WANTED_TAGS, as_of), export_dir
    )
    return read_csv(spark, export_dir, snapshot_schema(WANTED_TAGS))


def lookback_csv_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the raw rows for ``WANTED_TAGS`` in the latest snapshot's lookback to CSV."""
    lookback_df, _ = latest_lookback(PlantTables(spark, data_dir).archive)
    export_dir = export_dir or new_scratch_path(spark, "lookback_csv")
    export_csv(only_tags(lookback_df, WANTED_TAGS).select(*DATA_COLUMNS), export_dir)
    return read_csv(spark, export_dir, ARCHIVE_DATA_SCHEMA)


def archive_lookback_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hour's lookback depth and the number of rows skipped due to missing partitions."""
    return lookback_coverage(PlantTables(spark, data_dir).archive)


def tag_trailing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's current trailing average for each of its window classes."""
    plant = PlantTables(spark, data_dir)
    lookback_df, as_of = latest_lookback(plant.archive)
    return trailing_averages(lookback_df, tag_windows(plant.description), as_of).drop(
        "future_n"
    )


def strict_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current averages for any window length from the full archive, by device time only."""
    plant = PlantTables(spark, data_dir)
    windows_df = tag_windows(plant.description, classes=None)
    return trailing_averages(
        plant.archive, windows_df, latest_batch_time(plant.archive), strict=True
    )


def readings_with_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading in the latest lookback to its tag's current averages."""
    plant = PlantTables(spark, data_dir)
    lookback_df, as_of = latest_lookback(plant.archive)
    return join_readings_to_averages(lookback_df, tag_windows(plant.description), as_of)


def empty_input_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model inputs missing from the latest batch and the step that drops each one."""
    plant = PlantTables(spark, data_dir)
    lookback_df, as_of = latest_lookback(plant.archive)
    return diagnose_missing_inputs(
        lookback_df,
        as_of,
        plant.mapping,
        tag_windows(plant.description),
        plant.model_tags,
    )


def snapshot_replay(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> DataFrame:
    """Backfill the model input table by upserting the snapshot of every historical batch."""
    plant = PlantTables(spark, data_dir)
    table = Table.in_scratch(spark, "snapshots", *DAY_COLUMNS)
    if table_name:
        table = Table(spark, table_name, partition_columns=DAY_COLUMNS)
    snapshots_df = replay_snapshots(plant.archive, plant.description, WANTED_TAGS)
    table.upsert(snapshots_df, ["datetimeval"])
    return table.read(snapshots_df.columns)


def tag_average_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tags' trailing averages for every historical batch to a long-format table."""
    plant = PlantTables(spark, data_dir).fitted()
    calendar = BatchCalendar(plant.archive)
    table = Table.in_scratch(spark, "average_history")
    table.append(
        replay_averages(plant.archive, tag_windows(plant.description), calendar)
    )
    return table.read()


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's feature vector at the last batch of each hour to a table."""
    plant = PlantTables(spark, data_dir)
    batch_times_df = last_batch_of_each_hour(plant.archive)
    table = Table.in_scratch(spark, "model_inputs")
    table.append(
        model_vectors(
            plant.archive, plant.description, plant.model_tags, batch_times_df
        )
    )
    return table.read()


def lab_sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab result to its model's feature vector as of the sampling time."""
    plant = PlantTables(spark, data_dir)
    vectors_df = sample_vectors(
        plant.samples, plant.archive, plant.description, plant.model_tags
    )
    return vectors_df.select(
        "sample_id", "model_id", "datetimeval", "features", "assay"
    )


def late_average_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and corrected short-window averages affected by late readings."""
    plant = PlantTables(spark, data_dir)
    short_classes = [minutes for minutes in WINDOW_CLASSES if minutes != LOOKBACK_CLASS]
    return late_corrections(
        plant.archive, tag_windows(plant.description, short_classes)
    )


def snapshot_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model input's coverage and longest gap across all historical batches."""
    plant = PlantTables(spark, data_dir)
    return tag_coverage(plant.archive, tag_windows(plant.description), plant.model_tags)


def window_class_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical fill rates per tag and window class, to help choose a tag's class."""
    return class_fill_rates(PlantTables(spark, data_dir).archive)


def snapshot_backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table of model inputs that a backfill with the current mapping would change."""
    plant = PlantTables(spark, data_dir)
    windows_df = filter_listed_tags(tag_windows(plant.description), plant.model_tags)
    audit_table = Table.in_scratch(spark, "backfill_audit")
    audit_table.append(backfill_changes(plant.archive, plant.mapping, windows_df))
    return audit_table.read()


def discovered_column_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load all historical batches into a wide table per model, with schema evolution.

    Returns one row per column of each table: its tag, position and first value's timestamp, the
    table's snapshot count, and the count and mean of the column's values.
    """
    plant = PlantTables(spark, data_dir).fitted()
    tables = ModelTables(spark, new_scratch_path(spark, "model_tables"))
    for chunk in split_by_time(batch_times(plant.archive), col("batch_time")):
        available_df = plant.archive.filter(to_processed_at() <= chunk.until)
        lookback_df = filter_reachable_partitions(available_df, chunk.after)
        calendar = BatchCalendar(lookback_df, chunk.rows)
        features_df = tag_features(
            lookback_df, plant.description, plant.model_tags, calendar
        )
        tables.append(features_df, plant.model_tags)
    return tables.describe()
