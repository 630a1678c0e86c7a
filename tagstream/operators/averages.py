"""Point-in-time trailing averages, using the window configured in each tag's description."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_seconds,
    when,
)

from tagstream.functions.clock import MINUTE, instant
from tagstream.functions.parsing import (
    to_device_time,
    to_number,
    with_columns_evaluated_once,
)
from tagstream.operators.joins import Dimension, join_dimension
from tagstream.operators.readings import (
    deduplicate_readings,
    named,
    filter_numeric_values,
)
from tagstream.schemas import LOOKBACK_CLASS, READING_KEY, WINDOW_CLASSES
from tagstream.sources.workspace import materialize


def tag_windows(
    description: DataFrame, classes: Sequence[int] | None = WINDOW_CLASSES
) -> DataFrame:
    """Return each tag's distinct windows in ``classes``, or all positive windows if it is None."""
    window_filter = (
        col("windowsec") > 0 if classes is None else col("windowsec").isin(*classes)
    )
    return (
        named(description)
        .filter(window_filter)
        .select("tagname", "windowsec")
        .distinct()
    )


def last_second_in_window(device_time: Column) -> Column:
    """Return the last epoch second at which a reading is within the row's ``windowsec`` window."""
    return unix_seconds(device_time) + col("windowsec").cast("long") * MINUTE


def _in_window(device_time: Column, as_of: datetime | None, strict: bool) -> Column:
    is_recent = unix_seconds(instant(as_of)) <= last_second_in_window(device_time)
    return is_recent if strict else (col("windowsec") == LOOKBACK_CLASS) | is_recent


def trailing_averages(
    readings: DataFrame,
    windows: DataFrame | Dimension,
    as_of: datetime | None,
    strict: bool = False,
) -> DataFrame:
    """Compute the mean (``avg``) and count (``n``) of distinct numeric readings per tag and window.

    A reading is included if its device time is at most one window before ``as_of``; ``future_n``
    counts those timestamped after ``as_of``. The lookback class skips the time filter unless
    ``strict`` is set. All classes are computed in one pass, and expired or non-numeric readings
    are filtered out before the shuffle.
    """
    with_windows = join_dimension(readings.select(*READING_KEY), windows, ["tagname"])
    device_time = col("device_time")
    valid_readings = (
        with_columns_evaluated_once(with_windows, device_time=to_device_time())
        .filter(_in_window(device_time, as_of, strict) & to_number().isNotNull())
        .select(
            *READING_KEY, "windowsec", (device_time > instant(as_of)).alias("future")
        )
        .distinct()
    )
    return (
        filter_numeric_values(valid_readings)
        .groupBy("tagname", "windowsec")
        .agg(
            avg("value_number").alias("avg"),
            count("*").alias("n"),
            count_if("future").alias("future_n"),
        )
    )


def join_readings_to_averages(
    readings: DataFrame, windows: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Join distinct readings to their tag's averages; ``counted`` flags those included in each."""
    averages = trailing_averages(readings, windows, as_of).select(
        "tagname", "windowsec", "avg"
    )
    is_counted = to_number().isNotNull() & _in_window(
        to_device_time(), as_of, strict=False
    )
    joined = join_dimension(
        deduplicate_readings(readings), materialize(averages), ["tagname"], costly=True
    )
    return joined.withColumn("counted", coalesce(is_counted, lit(False)))


def diagnose_missing_inputs(
    readings: DataFrame,
    as_of: datetime | None,
    mapping: DataFrame,
    windows: DataFrame,
    model_tags: DataFrame,
) -> DataFrame:
    """Return the model tags missing from ``trailing_averages``, with the first matching ``cause``.

    ``models`` counts the models that lack the input. ``row_count`` counts the tag's rows, and
    ``newest`` is the latest device time of its numeric readings.
    """
    model_counts = model_tags.groupBy("tagname").agg(
        count_distinct("model_id").alias("models")
    )
    id_counts = mapping.groupBy("tagname").agg(count("tagid").alias("ids"))
    max_windows = windows.groupBy("tagname").agg(F.max("windowsec").alias("windowsec"))
    parsed = with_columns_evaluated_once(readings, is_number=to_number().isNotNull())
    reading_stats = parsed.groupBy("tagname").agg(
        count("*").alias("row_count"),
        bool_or("is_number").alias("has_number"),
        F.max(when(col("is_number"), to_device_time())).alias("newest"),
    )
    row_count = coalesce("row_count", lit(0))
    latest_time = col("newest")
    has_average = col("has_number") & _in_window(latest_time, as_of, strict=False)
    cause = (
        when((row_count == 0) & (coalesce("ids", lit(0)) == 0), "unmapped")
        .when(row_count == 0, "no_rows")
        .when(col("windowsec").isNull(), "no_window")
        .when(~col("has_number"), "not_numeric")
        .when(latest_time.isNull(), "unreadable_time")
        .otherwise("too_old")
    )
    return (
        model_counts.join(reading_stats, "tagname", "left")
        .join(id_counts, "tagname", "left")
        .join(max_windows, "tagname", "left")
        .filter(~has_average.eqNullSafe(True))
        .select(
            "tagname",
            cause.alias("cause"),
            "models",
            row_count.alias("row_count"),
            latest_time,
        )
    )
