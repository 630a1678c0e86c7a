"""Maintenance jobs, each run on an on-disk copy of the archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod

from tagstream.operators import maintenance
from tagstream.operators.thinning import thin
from tagstream.schemas import PARTITION_COLUMNS
from tagstream.sources.archive import Archive
from tagstream.sources.catalog import Table
from tagstream.sources.tables import PlantTables
from tagstream.sources.workspace import new_scratch_path

# Number of small files that each input split writes to each of its hourly partitions.
_SCATTERED_FILES = 4


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as many small files to simulate per-minute appends, then compact it."""
    archive_df = PlantTables(spark, data_dir).archive
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    bucket = pmod(F.hash("processed_timestamp", "tagno"), _SCATTERED_FILES)
    fragmented_df = reduce(
        DataFrame.union,
        (archive_df.filter(bucket == n) for n in range(_SCATTERED_FILES)),
    )
    fragmented_df.write.partitionBy(*PARTITION_COLUMNS).parquet(archive.folder.uri)

    maintenance.compact(archive)
    before_df = archive_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("rows_before")
    )
    after_df = maintenance.partition_sizes(archive).withColumnsRenamed(
        {"rows": "rows_after", "batches": "batches_after", "files": "files_after"}
    )
    return before_df.join(after_df, list(PARTITION_COLUMNS))


def archive_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace partitions older than the lookback with hourly summaries per tag."""
    archive = Archive.copy_of(PlantTables(spark, data_dir).fitted().archive)
    summary_table = Table.in_scratch(spark, "hourly_summaries")
    maintenance.roll_up_expired(archive, summary_table)
    return summary_table.read()


def archive_by_device_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the archive by device hour and return statistics for the new partitions."""
    archive_df = PlantTables(spark, data_dir).archive
    repartitioned_df = maintenance.write_by_device_hour(
        archive_df, new_scratch_path(spark, "by_device_hour")
    )
    return maintenance.device_hour_report(repartitioned_df)


def archive_refresh_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the archive's tag names from the current mapping and report the status of each."""
    plant = PlantTables(spark, data_dir)
    return maintenance.refresh_names(Archive.copy_of(plant.archive), plant.mapping)


def deadband_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample for long-term storage, keeping changes over 1% and one value every four hours."""
    table = Table.in_scratch(spark, "thinned")
    table.append(thin(PlantTables(spark, data_dir).archive))
    return table.read()
