"""Per-tag monitors for a stream of archive rows.

Rows must arrive in processing order, with equal processing times in the same batch. Each monitor
aggregates a batch to one row per tag and processing time before sorting within each tag. This
avoids skew: a high-volume tag costs no more to sort than one that reports once a minute.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    max_by,
    timestamp_micros,
    to_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.clock import MICROS, MINUTE, instant, get_time_range
from tagstream.functions.parsing import to_number, to_processed_at
from tagstream.operators.averages import tag_windows
from tagstream.operators.groups import Columns, map_groups
from tagstream.operators.joins import Dimension, join_dimension
from tagstream.operators.readings import (
    named,
    filter_numeric_values,
    filter_valid_device_times,
)
from tagstream.schemas import READING_KEY
from tagstream.sources.catalog import Table, read_table
from tagstream.sources.workspace import materialize
from tagstream.streaming.runner import CarriedState, MicroBatch, start_batches

LATE_READING_SCHEMA = (
    "tagname string, device_time timestamp, value string, processed_at timestamp, "
    "high_mark timestamp, behind_seconds long"
)
SMOOTHED_VALUE_SCHEMA = (
    "tagname string, processed_at timestamp, batch_avg double, smoothed double"
)

# Partition the table by `heard_on`, so that a batch only rewrites the days whose alerts change.
SILENCE_ALERT_SCHEMA = "tagname string, last_heard timestamp, resumed_at timestamp, windowsec int, heard_on date"

# Schemas of the state that each monitor persists between batches.
_HIGH_WATER_MARK_STATE_SCHEMA = "tagname string, latest timestamp"
_SMOOTHING_STATE_SCHEMA = "tagname string, micros long, smoothed double"
_SILENCE_STATE_SCHEMA = "tagname string, last_heard timestamp, alerted boolean"


def _compute_high_water_marks(
    readings: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Compute each tag's high-water mark before (``high_mark``) and after (``latest``) each time.

    Keeps only processing times with late readings (``overtaken``) and each tag's last (``is_last``).
    """
    time_ranges = readings.groupBy("tagname", "processed_at").agg(
        F.min("device_time").alias("earliest"), F.max("device_time").alias("latest")
    )
    tag_window = Window.partitionBy("tagname").orderBy(asc_nulls_first("processed_at"))
    high_water_mark = F.max("latest").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        time_ranges.unionByName(previous_state, allowMissingColumns=True)
        .select(
            "tagname",
            "processed_at",
            high_water_mark.alias("high_mark"),
            greatest(high_water_mark, "latest").alias("latest"),
            (col("earliest") < high_water_mark).alias("overtaken"),
            lead("latest").over(tag_window).isNull().alias("is_last"),
        )
        .filter(col("overtaken") | col("is_last"))
    )


def _with_high_water_mark(
    readings: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Join potentially late readings to their high-water marks.

    If the join needs a shuffle, first drop readings at or after their processing time's maximum mark.
    """
    join_keys = ["tagname", "processed_at"]
    dimension = Dimension.of(high_water_marks.select(*join_keys, "high_mark"))
    if not dimension.small:
        max_marks = materialize(
            high_water_marks.groupBy("processed_at").agg(
                F.max("high_mark").alias("top")
            )
        )
        with_max_mark = join_dimension(readings, max_marks, ["processed_at"])
        readings = with_max_mark.filter(col("device_time") < col("top")).drop("top")
    return join_dimension(readings, dimension, join_keys)


def start_late_readings(
    rows: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Append readings older than the latest device time previously processed for their tag."""
    spark = rows.sparkSession
    state = CarriedState(spark, checkpoint_dir, _HIGH_WATER_MARK_STATE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        readings = materialize(batch.rows, into=spark)
        high_water_marks = materialize(
            _compute_high_water_marks(readings, state.before(batch))
        )
        late_candidates = _with_high_water_mark(
            readings, high_water_marks.filter("overtaken")
        )
        lag_seconds = unix_seconds("high_mark") - unix_seconds("device_time")
        batch.append(
            late_candidates.withColumn("behind_seconds", lag_seconds).filter(
                lag_seconds > 0
            ),
            output_dir,
        )
        state.save(
            batch, high_water_marks.filter("is_last").select("tagname", "latest")
        )

    input_rows = (
        filter_valid_device_times(rows)
        .select(
            "tagname", "device_time", "value", to_processed_at().alias("processed_at")
        )
        .filter(col("device_time") <= col("processed_at"))
    )
    return start_batches(input_rows, process_batch, checkpoint_dir, trigger_seconds)


def _compute_smoothed_values(
    readings: DataFrame, previous_state: DataFrame, weight: float
) -> DataFrame:
    """Compute each tag's means and smoothed values, seeded by its state row (``carried``)."""

    def update_ema(smoothed: float, mean: float) -> float:
        return weight * mean + (1 - weight) * smoothed

    def smooth(**columns) -> Columns:
        return {
            **columns,
            "smoothed": list(accumulate(columns["batch_avg"].tolist(), update_ema)),
        }

    means = (
        filter_numeric_values(readings.distinct())
        .groupBy("tagname", "micros")
        .agg(avg("value_number").alias("batch_avg"), lit(False).alias("carried"))
    )
    # A tag's state row sorts first, so it seeds the moving average in place of the first mean.
    series = means.union(previous_state.withColumn("carried", lit(True)))
    output_schema = "micros long, batch_avg double, smoothed double, carried boolean"
    return map_groups(series, ["tagname"], smooth, output_schema, order=["micros"])


def start_smoothing(
    rows: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    weight: float = 0.2,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Append each tag's mean per processing time and the exponential moving average of the means."""
    state = CarriedState(rows.sparkSession, checkpoint_dir, _SMOOTHING_STATE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        updates = materialize(
            _compute_smoothed_values(batch.rows, state.before(batch), weight)
        )
        output_rows = updates.filter(~col("carried")).select(
            "tagname",
            timestamp_micros("micros").alias("processed_at"),
            "batch_avg",
            "smoothed",
        )
        batch.append(output_rows, output_dir)
        latest_aggs = F.max("micros").alias("micros"), max_by(
            "smoothed", "micros"
        ).alias("smoothed")
        state.save(batch, updates.groupBy("tagname").agg(*latest_aggs))

    input_rows = named(rows).select(
        *READING_KEY, unix_micros(to_processed_at()).alias("micros")
    )
    return start_batches(input_rows, process_batch, checkpoint_dir, trigger_seconds)


def _detect_silences(
    heartbeats: DataFrame,
    previous_state: DataFrame,
    windows: DataFrame,
    grace_minutes: int,
) -> DataFrame:
    """Return gaps over the timeout (``too_long``) and each tag's open gap (null ``resumed_at``)."""
    stream_time = instant(get_time_range(heartbeats, col("last_heard"))[1])
    shortest_windows = windows.groupBy("tagname").agg(
        F.min("windowsec").alias("windowsec")
    )
    next_time = lead("last_heard").over(
        Window.partitionBy("tagname").orderBy("last_heard")
    )
    gap_micros = unix_micros(coalesce("resumed_at", stream_time)) - unix_micros(
        "last_heard"
    )
    timeout_micros = (col("windowsec").cast("long") + grace_minutes) * MINUTE * MICROS
    return (
        named(heartbeats)
        .withColumn("alerted", lit(False))
        .union(previous_state)
        .withColumn("resumed_at", next_time)
        .join(shortest_windows, "tagname", "left")
        .withColumn(
            "too_long",
            col("alerted") | coalesce(gap_micros > timeout_micros, lit(False)),
        )
        .filter(col("too_long") | col("resumed_at").isNull())
    )


def start_silence_alerts(
    rows: DataFrame,
    description_table: str,
    alerts: Table,
    checkpoint_dir: str,
    grace_minutes: int = 1,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Alert when a tag has no numeric reading for over its shortest window plus ``grace_minutes``.

    Elapsed time is measured by the rows' processing times. An alert is written as soon as the
    timeout expires, and its ``resumed_at`` is set when the tag reports again.
    """
    spark = rows.sparkSession
    state = CarriedState(spark, checkpoint_dir, _SILENCE_STATE_SCHEMA)
    alerts.create(SILENCE_ALERT_SCHEMA)
    is_timed_out = col("too_long")
    is_open = col("resumed_at").isNull()

    def process_batch(batch: MicroBatch) -> None:
        heartbeats = materialize(batch.rows.distinct(), into=spark)
        windows = tag_windows(read_table(spark, description_table))
        silences = materialize(
            _detect_silences(heartbeats, state.before(batch), windows, grace_minutes)
        )
        alert_updates = silences.filter(is_timed_out & ~(col("alerted") & is_open))
        alerts.upsert(
            alert_updates.drop("alerted", "too_long").withColumn(
                "heard_on", to_date("last_heard")
            ),
            ["tagname", "last_heard"],
        )
        next_state = silences.filter(is_open).select(
            "tagname", "last_heard", is_timed_out.alias("alerted")
        )
        state.save(batch, next_state)

    # Keep non-numeric rows with a null tag name so that they still advance stream time.
    reporting_tag = when(to_number().isNotNull(), col("tagname")).alias("tagname")
    input_rows = rows.select(reporting_tag, to_processed_at().alias("last_heard"))
    return start_batches(input_rows, process_batch, checkpoint_dir, trigger_seconds)
