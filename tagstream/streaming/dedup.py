"""Deduplicate the readings in a stream of archive rows using bounded state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    explode,
    get,
    greatest,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.clock import instant, get_time_range
from tagstream.functions.parsing import to_processed_at
from tagstream.schemas import READING_KEY
from tagstream.sources.workspace import materialize
from tagstream.streaming.runner import CarriedState, MicroBatch, start_batches

_READING_SCHEMA = "tagname string, timestamp1 string, value string, confidence string"
DEDUP_OUTPUT_SCHEMA = f"{_READING_SCHEMA}, processed_at timestamp"
DEDUP_STATE_SCHEMA = f"{_READING_SCHEMA}, last_seen timestamp"


def _summarize_occurrences(
    rows: DataFrame, previous_state: DataFrame, ttl: timedelta
) -> DataFrame:
    """Return each reading's ``last_seen`` time and the processing times to emit (``passes``)."""

    def should_emit(processed_at: Column, index: Column) -> Column:
        last_seen = when(col("last_seen") <= processed_at, col("last_seen"))
        previous_time = greatest(get("times", index - 1), last_seen)
        return previous_time.isNull() | (previous_time + ttl < processed_at)

    processing_times = sort_array(collect_set("processed_at")).alias("times")
    return (
        rows.unionByName(previous_state, allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(processing_times, F.max("last_seen").alias("last_seen"))
        .select(
            *READING_KEY,
            F.filter("times", should_emit).alias("passes"),
            greatest("last_seen", array_max("times")).alias("last_seen"),
        )
    )


def start_dedup(
    rows: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    memory_minutes: int = 240,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Append each row unless a duplicate, emitted or not, preceded it within ``memory_minutes``.

    The state holds one row per reading with its last processing time, and is evicted once the
    stream has advanced by more than this TTL. Rows should arrive in processing order. An
    out-of-order row is never lost, but may be emitted as a duplicate.

    ``dropDuplicatesWithinWatermark`` is unsuitable because duplicates do not refresh its TTL and
    its state eviction depends on batch boundaries.
    """
    ttl = timedelta(minutes=memory_minutes)
    spark = rows.sparkSession
    state = CarriedState(spark, checkpoint_dir, DEDUP_STATE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        occurrences = materialize(
            _summarize_occurrences(batch.rows, state.before(batch), ttl), into=spark
        )
        deduplicated = occurrences.select(
            *READING_KEY, explode("passes").alias("processed_at")
        )
        batch.append(deduplicated, output_dir)
        stream_time = instant(get_time_range(occurrences, col("last_seen"))[1])
        state.save(
            batch,
            occurrences.filter(col("last_seen") >= stream_time - ttl).drop("passes"),
        )

    input_rows = rows.select(*READING_KEY, to_processed_at().alias("processed_at"))
    return start_batches(input_rows, process_batch, checkpoint_dir, trigger_seconds)
