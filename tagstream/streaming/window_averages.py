"""Tumbling window averages over device time, updated incrementally as late readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.clock import MICROS, MINUTE, floor_to_multiple
from tagstream.functions.parsing import to_processed_at
from tagstream.operators.averages import tag_windows
from tagstream.operators.joins import max_broadcast_rows
from tagstream.operators.readings import (
    filter_numeric_values,
    reading_hash,
    filter_valid_device_times,
)
from tagstream.schemas import READING_KEY, WINDOW_CLASSES
from tagstream.sources.catalog import Table, read_table
from tagstream.sources.workspace import materialize
from tagstream.streaming.runner import MicroBatch, RecentRows, start_batches

# Partition the table by `period`, so that a batch only rewrites the few partitions it can affect.
WINDOW_AVERAGES_SCHEMA = (
    "tagname string, windowsec int, window_start timestamp, n long, avg double, total double, "
    "last_batch string, period long"
)
_KEYS = ["tagname", "windowsec", "window_start", "period"]

_DEDUP_STATE_SCHEMA = (
    "tagname string, timestamp1 string, value string, confidence string, second long"
)
# Sentinel epoch second that precedes any parseable device time.
_MIN_EPOCH_SECOND = -(10**12)


def _filter_within_tolerance(rows: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return readings whose device time (``second``) is within the tolerance of processing time."""
    lag_micros = unix_micros(to_processed_at()) - unix_micros("device_time")
    device_second = unix_seconds("device_time").alias("second")
    return (
        filter_valid_device_times(rows)
        .filter(F.abs(lag_micros) <= tolerance_seconds * MICROS)
        .select(*READING_KEY, device_second)
    )


def _find_duplicate_candidates(previous_state: DataFrame, rows: DataFrame) -> DataFrame:
    """Prune the state to possible duplicates, so a small batch doesn't shuffle hours of readings."""
    hashes = broadcast(rows.select(reading_hash().alias("hash")))
    return previous_state.join(hashes, reading_hash() == col("hash"), "semi")


def _aggregate_new_per_minute(
    readings: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Aggregate new numeric readings per tag and minute: ``n``, ``total`` and ``newest`` second.

    Both aggregations share one shuffle, and partitioning by minute spreads a hot tag across tasks.
    """
    new_readings = (
        readings.withColumn("counted", lit(False))
        .unionByName(previous_state.withColumn("counted", lit(True)))
        .withColumn("minute", floor_to_multiple(col("second"), MINUTE))
        .repartition("tagname", "minute")
        .groupBy(*READING_KEY, "second", "minute")
        .agg(bool_or("counted").alias("counted"))
        .filter("not counted")
    )
    totals = count("*").alias("n"), F.sum("value_number").alias("total")
    return (
        filter_numeric_values(new_readings)
        .groupBy("tagname", "minute")
        .agg(*totals, F.max("second").alias("newest"))
    )


def _apply_increments(
    existing: DataFrame, increments: DataFrame, batch_name: str
) -> DataFrame:
    """Add a batch's counts and sums idempotently, skipping windows it has already updated."""
    needs_update = ~col("last_batch").eqNullSafe(batch_name)
    n, total = (
        coalesce(name, lit(0))
        + coalesce(when(needs_update, col(f"new_{name}")), lit(0))
        for name in ("n", "total")
    )
    return existing.join(increments, _KEYS, "full").select(
        *_KEYS,
        n.alias("n"),
        (total / n).alias("avg"),
        total.alias("total"),
        lit(batch_name).alias("last_batch"),
    )


def start_window_averages(
    rows: DataFrame,
    description_table: str,
    table: Table,
    checkpoint_dir: str,
    tolerance_minutes: int = 240,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Average a stream of archive rows, in processing order, over each tag's own window length.

    A reading is counted once, if its device time is within ``tolerance_minutes`` of processing time.

    An aggregation deduplicates each batch, and only readings that a later batch could duplicate are
    kept in state. Spark's state store would need a lookup and a write for every reading.
    """
    spark = rows.sparkSession
    tolerance_seconds = tolerance_minutes * MINUTE
    # Allow for clock skew both ways: one device may lead by the tolerance while another lags by it.
    retention_seconds = 2 * tolerance_seconds + MINUTE
    state = RecentRows(spark, checkpoint_dir, _DEDUP_STATE_SCHEMA, retention_seconds)
    table.create(WINDOW_AVERAGES_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        previous_state, max_device_second = state.before(batch)
        if max_device_second is None:
            max_device_second = _MIN_EPOCH_SECOND
        elif batch.rows.count() <= max_broadcast_rows(spark, len(READING_KEY)):
            previous_state = _find_duplicate_candidates(previous_state, batch.rows)
        readings = _filter_within_tolerance(batch.rows, tolerance_seconds).filter(
            col("second") > max_device_second - retention_seconds
        )
        per_minute = materialize(
            _aggregate_new_per_minute(readings, previous_state), into=spark
        )
        max_device_second = per_minute.agg(
            greatest(F.max("newest"), lit(max_device_second))
        ).first()[0]
        watermark = max_device_second - retention_seconds
        recent_rows = batch.rows.filter(
            unix_seconds(to_processed_at()) >= watermark - tolerance_seconds
        )
        state.add(
            batch,
            _filter_within_tolerance(recent_rows, tolerance_seconds).filter(
                col("second") > watermark
            ),
            max_device_second,
        )

        window_start = floor_to_multiple(col("minute"), col("windowsec") * MINUTE)
        increments = (
            per_minute.join(
                tag_windows(read_table(table.spark, description_table)), "tagname"
            )
            .withColumn("window_start", timestamp_seconds(window_start))
            .withColumn(
                "period", floor_to_multiple(window_start, max(WINDOW_CLASSES) * MINUTE)
            )
            .groupBy(*_KEYS)
            .agg(F.sum("n").alias("new_n"), F.sum("total").alias("new_total"))
        )
        table.merge(
            increments,
            lambda existing, updates: _apply_increments(existing, updates, batch.name),
        )

    input_rows = rows.select(*READING_KEY, "processed_timestamp")
    return start_batches(input_rows, process_batch, checkpoint_dir, trigger_seconds)
