"""Detect device clock skew, which puts too many or too few readings in short windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, unix_seconds, when, year

from tagstream.functions.parsing import (
    to_device_time,
    to_processed_at,
    with_columns_evaluated_once,
)

# A device time before this year indicates a clock reset.
FIRST_PLAUSIBLE_YEAR = 1971


def find_clock_skew_episodes(
    archive: DataFrame,
    ahead_seconds: int = 60,
    behind_seconds: int = 600,
    min_behind_batches: int = 5,
) -> DataFrame:
    """Find runs of consecutive batches in which a ``tagno``'s clock was reset, ahead or behind.

    A device's offset in a batch is the latest device time first seen in that batch, minus the batch
    time. "Behind" runs shorter than ``min_behind_batches`` are ignored as late-arriving data.
    """
    parsed = with_columns_evaluated_once(archive, device_time=to_device_time()).dropna(
        subset="device_time"
    )
    latest_per_batch = (
        parsed.groupBy("tagno", "device_time")
        .agg(F.min(to_processed_at()).alias("batch_time"))
        .groupBy("tagno", "batch_time")
        .agg(F.max("device_time").alias("device_time"))
    )

    # Each device now has at most one row per batch, regardless of its reporting rate.
    offset = unix_seconds("device_time") - unix_seconds("batch_time")
    skew_kind = (
        when(year("device_time") < FIRST_PLAUSIBLE_YEAR, "reset")
        .when(offset > ahead_seconds, "ahead")
        .when(offset < -behind_seconds, "behind")
        .otherwise("normal")
    )
    device_window = Window.partitionBy("tagno").orderBy("batch_time")
    return (
        latest_per_batch.withColumns({"offset": offset, "kind": skew_kind})
        .withColumn("changed", col("kind") != lag("kind").over(device_window))
        .withColumn("episode", count_if("changed").over(device_window))
        .filter(col("kind") != "normal")
        .groupBy("tagno", "kind", "episode")
        .agg(
            F.min("batch_time").alias("episode_start"),
            F.max("batch_time").alias("episode_end"),
            count("*").alias("batches"),
            F.min("offset").alias("offset_min"),
            F.max("offset").alias("offset_max"),
        )
        .filter((col("kind") != "behind") | (col("batches") >= min_behind_batches))
        .drop("episode")
    )
