"""Select the lookback window: the archive rows read by a snapshot at a given time.

The window covers rows processed up to that time, in its clock hour and the preceding four hours.
An empty hour indicates an ingestion outage, and all earlier hours are excluded.
"""

from collections.abc import Collection, Iterable
from datetime import datetime
from itertools import takewhile
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    timestamp_seconds,
    when,
)

from tagstream.functions.clock import (
    HOUR,
    MICROS,
    from_micros,
    hour_start_seconds,
    instant,
    partition_hour,
    steps,
    get_time_range,
)
from tagstream.functions.parsing import to_processed_at
from tagstream.schemas import LOOKBACK_HOURS, PARTITION_COLUMNS

_AGES = range(LOOKBACK_HOURS + 1)


def _hours_before(as_of: datetime, age: int) -> str:
    return f"timestamp_seconds({floor(as_of.timestamp()) - age * HOUR})"


def _in_hours(as_of: datetime, ages: Iterable[int]) -> Column:
    """Build a filter comparing partition columns to constants, so Spark prunes partitions and row groups."""

    def build_hour_predicate(age: int) -> str:
        timestamp_sql = _hours_before(as_of, age)
        return " AND ".join(
            f"{column} = {column}({timestamp_sql})" for column in PARTITION_COLUMNS
        )

    return expr(" OR ".join(map(build_hour_predicate, ages)) or "false")


def _contiguous_ages(ages: Collection[int]) -> Iterable[int]:
    return takewhile(lambda age: age in ages, _AGES)


def latest_lookback(archive: DataFrame) -> tuple[DataFrame, datetime | None]:
    """Return the latest batch's lookback rows and its batch time (None if the archive is empty)."""
    hours = (
        archive.select(*PARTITION_COLUMNS)
        .distinct()
        .select(partition_hour().alias("start"))
    )
    hour_starts = [row.start for row in hours.orderBy(desc("start")).take(len(_AGES))]
    if not hour_starts:
        return archive, None
    latest_hour = from_micros(hour_starts[0] * MICROS)
    _, batch_time = get_time_range(
        archive.filter(_in_hours(latest_hour, [0])), to_processed_at()
    )
    ages = {(hour_starts[0] - start) // HOUR for start in hour_starts}
    return archive.filter(_in_hours(latest_hour, _contiguous_ages(ages))), batch_time


def latest_batch_time(archive: DataFrame) -> datetime | None:
    """Return the latest processing time from the newest partition, or None if the archive is empty."""
    return latest_lookback(archive)[1]


def filter_to_lookback(archive: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the lookback rows at ``as_of``. The result is empty if that hour has no rows yet."""
    if as_of is None:
        return archive.filter(lit(False))
    visible_rows = archive.filter(to_processed_at() <= instant(as_of))
    partitions = (
        visible_rows.filter(_in_hours(as_of, _AGES))
        .select(*PARTITION_COLUMNS)
        .distinct()
    )
    age = (hour_start_seconds(instant(as_of)) - partition_hour()) / HOUR
    ages = {row[0] for row in partitions.select(age.cast("int")).collect()}
    return visible_rows.filter(_in_hours(as_of, _contiguous_ages(ages)))


def filter_reachable_partitions(
    archive: DataFrame, start_time: datetime | None
) -> DataFrame:
    """Filter to the partitions that a snapshot at or after ``start_time`` could read."""
    if start_time is None:
        return archive.filter(lit(False))
    cutoff = _hours_before(start_time, LOOKBACK_HOURS)
    predicate = "true"
    for column in reversed(PARTITION_COLUMNS):
        predicate = f"{column} > {column}({cutoff}) OR {column} = {column}({cutoff}) AND ({predicate})"
    return archive.filter(predicate)


def explode_lookback_hours(hourly: DataFrame) -> DataFrame:
    """Replicate each row for every ``clock_hour`` whose lookback covers it, ``age`` hours later."""
    exploded = hourly.withColumn("age", explode(lit(list(_AGES))))
    return exploded.withColumn("clock_hour", col("clock_hour") + col("age") * HOUR)


def hours_read(has_rows: Column) -> Column:
    """Return an aggregate over ``explode_lookback_hours`` counting hours back to the first empty one."""
    non_empty_ages = collect_set(when(has_rows, col("age")))
    return array_min(array_except(lit([*_AGES, len(_AGES)]), non_empty_ages))


def lookback_coverage(archive: DataFrame) -> DataFrame:
    """Report the lookback's hours read, rows read and rows excluded per clock hour, including empty hours."""
    partition_counts = archive.groupBy(*PARTITION_COLUMNS).count()
    hourly = partition_counts.select(partition_hour().alias("clock_hour"), "count")
    counts_by_age = [
        F.sum(when(col("age") == age, col("count")).otherwise(0)) for age in _AGES
    ]
    coverage = (
        explode_lookback_hours(hourly)
        .groupBy("clock_hour")
        .agg(
            hours_read(lit(True)).alias("hours_read"),
            array(*counts_by_age).alias("counts"),
        )
    )
    hour_range = hourly.agg(
        steps(F.min("clock_hour"), F.max("clock_hour"), HOUR).alias("hours")
    )
    hour_spine = hour_range.select(explode("hours").alias("clock_hour"))

    def sum_row_counts(num_hours: Column | int) -> Column:
        zero = lit(0).cast("long")
        return coalesce(
            aggregate(F.slice("counts", 1, num_hours), zero, lambda acc, x: acc + x),
            zero,
        )

    return hour_spine.join(coverage, "clock_hour", "left").select(
        timestamp_seconds("clock_hour").alias("hour_start"),
        sum_row_counts(1).alias("row_count"),
        coalesce("hours_read", lit(0)).alias("hours_read"),
        sum_row_counts(col("hours_read")).alias("rows_read"),
        (sum_row_counts(len(_AGES)) - sum_row_counts(col("hours_read"))).alias(
            "rows_hidden"
        ),
    )
