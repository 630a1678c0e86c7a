"""Maintain a table of each tag's latest value, loaded from the archive and updated by a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.clock import next_batch_time
from tagstream.functions.parsing import to_processed_at
from tagstream.operators.mapping import attach_names
from tagstream.operators.readings import (
    filter_numeric_values,
    filter_valid_device_times,
)
from tagstream.sources.arrivals import Arrivals
from tagstream.sources.catalog import Table, read_table
from tagstream.sources.landing import (
    materialize_elements,
    stream_arrivals,
    stream_files,
)
from tagstream.sources.tag_xml import flatten
from tagstream.sources.workspace import materialize
from tagstream.streaming.runner import MicroBatch, has_unfinished_batch, start_batches


def _get_latest_per_tag(readings: DataFrame) -> DataFrame:
    """Return each tag's latest reading using max, which is idempotent and order-independent."""
    latest = F.max(struct("device_time", "processed_at", "value_number")).alias(
        "latest"
    )
    return (
        readings.groupBy("tagname")
        .agg(latest)
        .select(
            "tagname",
            "latest.device_time",
            "latest.value_number",
            "latest.processed_at",
        )
    )


def upsert_latest(table: Table, readings: DataFrame) -> None:
    """Upsert the latest reading per ``tagname``, ignoring device times after ``processed_at``."""
    valid_readings = filter_valid_device_times(filter_numeric_values(readings)).filter(
        col("device_time") <= col("processed_at")
    )
    table.merge(
        _get_latest_per_tag(valid_readings),
        lambda existing, updates: _get_latest_per_tag(existing.unionByName(updates)),
    )


def load_latest(table: Table, archive: DataFrame) -> None:
    """Populate the table from archive rows."""
    upsert_latest(table, archive.withColumn("processed_at", to_processed_at()))


def follow_latest_values(
    rows: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert a stream of archive rows, such as the feed of a running ingest job."""

    def process_batch(batch: MicroBatch) -> None:
        load_latest(table, materialize(batch.rows, into=table.spark))

    return start_batches(rows, process_batch, checkpoint_dir, trigger_seconds)


def start_latest_values(
    spark: SparkSession,
    landing_dir: str,
    mapping_table: str,
    table: Table,
    checkpoint_dir: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert readings from files arriving in ``landing_dir``, leaving the files in place."""

    def process_batch(batch: MicroBatch) -> None:
        mapping = read_table(spark, mapping_table).select("tagid", "tagname")
        readings = flatten(materialize_elements(spark, batch.rows))
        timestamped = readings.withColumn("processed_at", next_batch_time("arrived_at"))
        upsert_latest(table, attach_names(timestamped, mapping, stored=True))

    arrivals = Arrivals(spark, landing_dir, checkpoint_dir)
    files = (
        stream_arrivals(arrivals)
        if arrivals.usable
        else stream_files(spark, landing_dir)
    )
    if trigger_seconds is None and has_unfinished_batch(spark, checkpoint_dir):
        start_batches(files, process_batch, checkpoint_dir, None).awaitTermination()
    return start_batches(files, process_batch, checkpoint_dir, trigger_seconds)
