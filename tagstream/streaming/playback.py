"""Replay stored files or archive rows through a streaming job, to backfill or test a change."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.clock import (
    hour_start_seconds,
    next_batch_time,
    partition_start,
    get_time_range,
)
from tagstream.schemas import ARCHIVE_DATA_SCHEMA, DATA_COLUMNS, PARTITION_COLUMNS
from tagstream.session import settings
from tagstream.sources.landing import write_landing_files
from tagstream.sources.storage import Folder
from tagstream.sources.workspace import new_scratch_path
from tagstream.streaming.ingest import Ingest, IngestConfig

DELIVERIES_SETTING = "spark.tagstream.playbackDeliveries"
DEFAULT_DELIVERIES = 2

_OPEN_FILES = 4


@dataclass(frozen=True)
class Delivery:
    """The rows to replay for the time range from ``after`` (exclusive) to ``until`` (inclusive)."""

    rows: DataFrame
    after: datetime
    until: datetime


def split_by_time(rows: DataFrame, timestamp: Column) -> list[Delivery]:
    """Split rows into ``spark.tagstream.playbackDeliveries`` equal time ranges, oldest first."""
    num_deliveries = int(
        rows.sparkSession.conf.get(DELIVERIES_SETTING, str(DEFAULT_DELIVERIES))
    )
    min_time, max_time = get_time_range(rows, timestamp)
    if min_time is None:
        return []
    boundaries = [min_time - timedelta(microseconds=1)]
    boundaries += [
        min_time + (max_time - min_time) * index // num_deliveries
        for index in range(1, num_deliveries + 1)
    ]
    return [
        Delivery(rows.filter((timestamp > after) & (timestamp <= until)), after, until)
        for after, until in pairwise(boundaries)
        if after < until
    ]


def split_files_by_arrival(files: DataFrame) -> list[Delivery]:
    """Split files into deliveries by arrival, keeping files with the same batch time together."""
    return split_by_time(files, next_batch_time("arrived_at"))


def scratch_config(spark: SparkSession, mapping_table: str, **options) -> IngestConfig:
    """Build an ingest config that uses scratch folders unless overridden in ``options``."""
    root = new_scratch_path(spark, "ingest")
    folders = {
        f"{name}_dir": f"{root}/{name}"
        for name in ("landing", "consumed", "archive", "checkpoint")
    }
    return IngestConfig(mapping_table=mapping_table, **(folders | options))


def replay_files(job: Ingest, files: DataFrame) -> None:
    """Replay files in arrival order, resuming the job from its checkpoint for each delivery."""
    for delivery in split_files_by_arrival(files):
        write_landing_files(delivery.rows, job.config.landing_dir)
        job.run_available()


def replay_files_by_hour(job: Ingest, files: DataFrame) -> None:
    """Replay files like ``replay_files``, with one delivery per clock hour in which any arrived."""
    arrival_hour = hour_start_seconds(col("arrived_at"))
    for (hour_start,) in sorted(files.select(arrival_hour).distinct().collect()):
        write_landing_files(
            files.filter(arrival_hour == hour_start), job.config.landing_dir
        )
        job.run_available()


def replay_files_live(
    job: Ingest, files: DataFrame, before_delivery: Callable[[Delivery], None]
) -> None:
    """Replay files in order through a running job, calling ``before_delivery`` for each delivery.

    Each delivery is written during the previous batch, so the stream never sees a partial delivery.
    """

    def write_deliveries() -> Iterator[None]:
        for delivery in split_files_by_arrival(files):
            before_delivery(delivery)
            if not delivery.rows.isEmpty():
                write_landing_files(delivery.rows, job.config.landing_dir)
                yield

    delivery_writer = write_deliveries()
    next(delivery_writer, None)
    live_job = Ingest(
        job.spark, job.config, [*job.steps, lambda batch: next(delivery_writer, None)]
    )
    query = live_job.start(poll_seconds=0)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def replay_rows(
    archive: DataFrame, start_query: Callable[[DataFrame, str], StreamingQuery]
) -> None:
    """Replay archive rows in whole-hour groups through ``start_query(rows, checkpoint_dir)``.

    The query must stop after processing the available data, and is restarted for each delivery. The
    archive is copied in one pass regardless of the number of deliveries.
    """
    spark = archive.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "rows"))
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    partitions = archive.select(*PARTITION_COLUMNS).distinct()
    partition_time = partition_start()
    after_start_flags = [
        (partition_time > delivery.after).cast("int")
        for delivery in split_by_time(partitions, partition_time)
    ]
    with_delivery_id = archive.select(
        *DATA_COLUMNS, sum(after_start_flags, lit(0)).alias("delivery")
    )
    # One concurrent writer per delivery partition avoids a sort in each task.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES}):
        with_delivery_id.write.partitionBy("delivery").parquet(folder / "_waiting")

    for delivery_id in range(1, len(after_start_flags) + 1):
        staging_path = f"_waiting/delivery={delivery_id}"
        if folder.exists(staging_path):
            folder.move(staging_path, f"delivery-{delivery_id}")
            rows = spark.readStream.schema(ARCHIVE_DATA_SCHEMA).parquet(
                folder / "delivery-*"
            )
            start_query(rows, checkpoint_dir).awaitTermination()
