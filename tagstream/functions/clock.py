"""Time arithmetic. Calendar fields use the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    make_date,
    make_timestamp,
    minute,
    month,
    pmod,
    second,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def system_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def get_time_range(
    df: DataFrame, ts: Column
) -> tuple[datetime, datetime] | tuple[None, None]:
    """Return the min and max of a timestamp column, independent of the driver's time zone."""
    min_us, max_us = df.agg(unix_micros(F.min(ts)), unix_micros(F.max(ts))).first()
    return (
        (None, None) if min_us is None else (from_micros(min_us), from_micros(max_us))
    )


def instant(moment: datetime | None) -> Column:
    """Return a timestamp literal that keeps its type when null."""
    return lit(moment).cast("timestamp")


def floor_to_multiple(number: Column, step: Column | int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return number - pmod(number, step)


def ceil_to_multiple(number: Column, step: int) -> Column:
    """Round an integer up to a multiple of ``step``."""
    return floor_to_multiple(number + (step - 1), step)


def next_batch_time(ts: Column | str, batch_seconds: int = MINUTE) -> Column:
    """Return the first batch time at or after a timestamp."""
    return timestamp_micros(ceil_to_multiple(unix_micros(ts), batch_seconds * MICROS))


def hour_start_seconds(ts: Column) -> Column:
    """Truncate a timestamp to the hour and return it as epoch seconds."""
    return unix_seconds(ts) - minute(ts) * MINUTE - second(ts)


def steps(start: Column, stop: Column, step: int) -> Column:
    """Return the inclusive sequence from ``start`` to ``stop``, or null if ``stop < start``."""
    return when(start <= stop, sequence(start, stop, lit(step).cast("long")))


def partition_values(ts: Column) -> dict[str, Column]:
    """Return the archive partition values for a timestamp."""
    return {
        "year": year(ts),
        "month": month(ts),
        "day": dayofmonth(ts),
        "hour": hour(ts),
    }


def partition_start() -> Column:
    """Return the start timestamp of an archive row's hourly partition."""
    return make_timestamp("year", "month", "day", "hour", lit(0), lit(0))


def partition_hour() -> Column:
    """Return ``partition_start`` as epoch seconds."""
    return unix_seconds(partition_start())


def partition_date() -> Column:
    """Return the processing date of an archive row."""
    return make_date("year", "month", "day")
