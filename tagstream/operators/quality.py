"""Archive data quality checks: parse failures, duplicates, late data, conflicts and silent tags."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from tagstream.functions.clock import MICROS, MINUTE, instant, partition_date
from tagstream.functions.parsing import (
    to_device_time,
    to_number,
    to_processed_at,
    with_columns_evaluated_once,
)
from tagstream.operators.batches import number_batches
from tagstream.operators.joins import join_dimension
from tagstream.operators.readings import (
    deduplicate_keep_earliest,
    get_valid_measurements,
    named,
    filter_valid_device_times,
)
from tagstream.operators.skew import find_hot_keys, with_running_totals
from tagstream.schemas import DATA_COLUMNS, READING_KEY
from tagstream.sources.storage import Folder
from tagstream.sources.workspace import materialize

TYPED_READING_SCHEMA = (
    "tagno string, tagname string, device_time timestamp, value_number double, "
    "confidence_number double, processed_at timestamp"
)
RAW_TEXT_COLUMNS = ("timestamp1", "value", "confidence", "processed_timestamp")
REJECTED_READING_SCHEMA = ", ".join(
    [
        TYPED_READING_SCHEMA,
        *(f"{name} string" for name in ("reason", *RAW_TEXT_COLUMNS)),
    ]
)


def typed_readings(archive: DataFrame) -> DataFrame:
    """Return the raw and typed columns with a rejection ``reason``, which is null for valid rows."""
    parsed = with_columns_evaluated_once(
        archive.select(*DATA_COLUMNS),
        device_time=to_device_time(),
        value_number=to_number("value"),
        confidence_number=to_number("confidence"),
        processed_at=to_processed_at(),
    )
    rejection_reason = (
        when(col("tagname").isNull(), "no_name")
        .when(col("device_time").isNull(), "bad_time")
        .when(col("value_number").isNull(), "bad_value")
    )
    return parsed.withColumn("reason", rejection_reason)


def write_typed_and_rejected(archive: DataFrame, path: str) -> tuple[str, str]:
    """Write valid and rejected rows to two new partitions under ``path`` in a single pass.

    Returns the paths of the valid rows (``TYPED_READING_SCHEMA``) and the quarantined rows
    (``REJECTED_READING_SCHEMA``).
    """
    is_rejected = col("reason").isNotNull()
    raw_text_cols = {name: when(is_rejected, col(name)) for name in RAW_TEXT_COLUMNS}
    output_df = typed_readings(archive).withColumns(
        {**raw_text_cols, "rejected": is_rejected}
    )
    output_df.write.partitionBy("rejected").parquet(path)

    folder = Folder(archive.sparkSession, path)
    typed_partition = "rejected=false"
    quarantine_partition = "rejected=true"
    folder.create(typed_partition)
    folder.create(quarantine_partition)
    return folder / typed_partition, folder / quarantine_partition


def compute_daily_quality(archive: DataFrame) -> DataFrame:
    """Count rows, duplicates and each type of quality issue per tag and processing date."""
    parsed = with_columns_evaluated_once(archive, device_time=to_device_time())
    reading_counts = parsed.groupBy(
        partition_date().alias("processed_date"), *READING_KEY
    ).agg(
        count("*").alias("copies"),
        count_if(col("device_time").isNull()).alias("bad_times"),
        count_if(col("device_time") > to_processed_at()).alias("future_times"),
    )

    def count_failing_rows(condition: Column) -> Column:
        return F.sum(when(condition, 0).otherwise(col("copies")))

    return reading_counts.groupBy("tagname", "processed_date").agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeats"),
        count_failing_rows(to_number("value").isNotNull()).alias("bad_values"),
        F.sum("bad_times").alias("bad_times"),
        F.sum("future_times").alias("future_times"),
        count_failing_rows(to_number("confidence") >= 100).alias("low_confidence"),
    )


def profile_batches(archive: DataFrame) -> DataFrame:
    """Return each batch's row, tag and new reading counts, and the time since the previous batch."""
    tag_counts = archive.groupBy(
        to_processed_at().alias("batch_time"), "tagname"
    ).count()
    batch_sizes = tag_counts.groupBy("batch_time").agg(
        F.sum("count").alias("row_count"), count("tagname").alias("tags")
    )
    new_reading_counts = (
        deduplicate_keep_earliest(archive)
        .groupBy(col("processed_at").alias("batch_time"))
        .count()
    )
    return (
        number_batches(materialize(batch_sizes))
        .join(new_reading_counts, "batch_time", "left")
        .select(
            "batch_time",
            "row_count",
            "tags",
            coalesce("count", lit(0)).alias("new_readings"),
            (unix_millis("batch_time") - unix_millis("previous_time")).alias(
                "gap_millis"
            ),
        )
    )


def profile_arrival_lags(archive: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute each tag's exact lag percentiles and count readings that missed its shortest window."""
    lag = (unix_seconds("processed_at") - unix_seconds("device_time")).alias("lag")
    histogram = (
        filter_valid_device_times(deduplicate_keep_earliest(archive))
        .groupBy("tagname", lag)
        .agg(count("*").alias("n"))
    )
    shortest_windows = windows.groupBy("tagname").agg(
        F.min("windowsec").cast("long").alias("shortest")
    )
    joined = join_dimension(
        histogram, shortest_windows, ["tagname"], "left", costly=True
    )
    cumulative_counts = with_running_totals(
        joined, "tagname", "lag", ["n"], find_hot_keys(archive, ["tagname"])
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(
            when(col("n_so_far") * 100 >= col("n_total") * percent, col("lag"))
        )

    is_late = (col("lag") > col("shortest") * MINUTE).cast("int")
    return cumulative_counts.groupBy("tagname").agg(
        F.sum("n").alias("n"),
        F.min("lag").alias("lag_min"),
        lag_percentile(50).alias("lag_p50"),
        lag_percentile(95).alias("lag_p95"),
        F.max("lag").alias("lag_max"),
        F.sum(is_late * col("n")).alias("too_late"),
    )


def find_conflicting_readings(archive: DataFrame) -> DataFrame:
    """Find device times where a tag has multiple distinct readings, and the ``kind`` of conflict."""
    observation_key = ["tagname", "device_time", "value_number"]
    confidence_counts = (
        get_valid_measurements(archive).groupBy(*observation_key, "confidence").count()
    )
    value_counts = confidence_counts.groupBy(*observation_key).agg(
        F.sum("count").alias("readings"), count("*").alias("confidences")
    )
    conflict_kind = (
        when(count("*") > 1, "value")
        .when(F.max("confidences") > 1, "confidence")
        .otherwise("spelling")
    )
    return (
        value_counts.groupBy("tagname", "device_time")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("distinct_values"),
            F.min("value_number").alias("value_min"),
            F.max("value_number").alias("value_max"),
            conflict_kind.alias("kind"),
        )
        .filter(col("readings") > 1)
    )


def find_silent_tags(
    archive: DataFrame,
    mapping: DataFrame,
    as_of: datetime | None,
    lookback_minutes: int = 240,
) -> DataFrame:
    """Find mapped tags with no numeric value processed in the ``lookback_minutes`` up to ``as_of``."""
    last_activity = archive.groupBy("tagname").agg(
        F.max(to_processed_at()).alias("last_seen"),
        F.max(when(to_number().isNotNull(), to_processed_at())).alias("last_numeric"),
    )

    def is_recent(column: str) -> Column:
        age_micros = unix_micros(instant(as_of)) - unix_micros(column)
        return coalesce(age_micros <= lookback_minutes * MINUTE * MICROS, lit(False))

    status = (
        when(col("last_seen").isNull(), "never")
        .when(is_recent("last_seen"), "not_numeric")
        .otherwise("stopped")
    )
    return (
        named(mapping)
        .select("tagname")
        .distinct()
        .join(last_activity, "tagname", "left")
        .filter(~is_recent("last_numeric"))
        .select("tagname", status.alias("status"), "last_seen", "last_numeric")
    )
