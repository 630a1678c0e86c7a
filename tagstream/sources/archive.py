"""Parquet archive storage, partitioned by ``year=/month=/day=/hour=`` without zero padding."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    date_format,
    lit,
    sequence,
    timestamp_seconds,
    transform,
)

from tagstream.functions.clock import (
    HOUR,
    hour_start_seconds,
    instant,
    partition_values,
)
from tagstream.schemas import (
    ARCHIVE_SCHEMA,
    DATA_COLUMNS,
    LOOKBACK_HOURS,
    PARTITION_COLUMNS,
)
from tagstream.session import no_rows
from tagstream.sources.publish import WriteFn, append_once, replace_files
from tagstream.sources.storage import Folder
from tagstream.sources.workspace import new_scratch_path


def to_archive_rows(readings_df: DataFrame) -> DataFrame:
    """Convert mapped readings to the archive schema, using ``batch_time`` as processing time."""
    timestamped_df = readings_df.withColumn("processed_timestamp", col("batch_time"))
    partition_exprs = partition_values(col("batch_time"))
    return timestamped_df.select(
        *(col(name).cast("string") for name in DATA_COLUMNS),
        *(value.alias(name) for name, value in partition_exprs.items()),
    )


def rebalance_by_partition(
    df: DataFrame, columns: Sequence[str] = PARTITION_COLUMNS
) -> DataFrame:
    """Rebalance by partition to avoid small files. Large partitions are split across tasks."""
    return df.hint("rebalance", *columns)


def partitioned_writer(
    df: DataFrame, columns: Sequence[str] = PARTITION_COLUMNS
) -> WriteFn:
    """Return a writer in which each task appends one file per partition it has rows for."""
    return df.write.mode("append").partitionBy(*columns).parquet


def hour_partition_path(timestamp: Column) -> Column:
    """Return the relative path of the hourly partition that contains ``timestamp``."""
    return date_format(timestamp, "'year='y'/month='M'/day='d'/hour='H")


def hour_folder_start(name: str) -> datetime:
    """Parse a relative partition path into the partition's wall-clock start time."""
    return datetime(*(int(part.partition("=")[2]) for part in name.split("/")))


class Archive:
    """Reader and writer for a single archive directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Archive":
        """Create an empty archive in this run's scratch space."""
        return cls(spark, new_scratch_path(spark, "archive"))

    @classmethod
    def copy_of(cls, df: DataFrame) -> "Archive":
        """Copy another archive's rows to scratch space. They are already clustered by hour."""
        archive = cls.in_scratch(df.sparkSession)
        partitioned_writer(df)(archive.folder.uri)
        return archive

    def hours(self) -> list[str]:
        """List the relative paths of all hourly partitions, oldest first."""
        return sorted(
            self.folder.glob("year=*/month=*/day=*/hour=*"), key=hour_folder_start
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the full archive, or only the given partitions without listing other directories."""
        relative_paths = [""] if partitions is None else partitions
        paths = [
            self.folder / name for name in relative_paths if self.folder.exists(name)
        ]
        if not paths:
            return no_rows(self.spark, ARCHIVE_SCHEMA)
        return (
            self.spark.read.schema(ARCHIVE_SCHEMA)
            .option("basePath", self.folder.uri)
            .parquet(*paths)
        )

    def read_recent(self) -> DataFrame:
        """Read the partitions covering the latest batch's lookback."""
        return self.read(self.hours()[-LOOKBACK_HOURS - 1 :])

    def read_lookback(self, start: datetime, end: datetime) -> DataFrame:
        """Read the partitions covering the lookback of snapshots from ``start`` through ``end``."""
        lookback_start = hour_start_seconds(instant(start)) - LOOKBACK_HOURS * HOUR
        hours = sequence(lookback_start, hour_start_seconds(instant(end)), lit(HOUR))
        paths = transform(
            hours, lambda hour: hour_partition_path(timestamp_seconds(hour))
        )
        return self.read(
            self.spark.sql("VALUES (0)").select(array_distinct(paths)).first()[0]
        )

    def append(self, df: DataFrame, idempotency_key: str | None = None) -> None:
        """Append rows. Appends with the same ``idempotency_key`` are applied only once."""
        write_fn = partitioned_writer(rebalance_by_partition(df))
        if idempotency_key is None:
            write_fn(self.folder.uri)
        else:
            append_once(self.folder, idempotency_key, write_fn)

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df``'s input files with ``new_df``, keeping files added since its ``read``."""
        old_files = [self.folder.relative_to_url(url) for url in old_df.inputFiles()]
        replace_files(self.folder, old_files, partitioned_writer(new_df))
