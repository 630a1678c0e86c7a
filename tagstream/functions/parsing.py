"""Parse numbers and timestamps sent by devices. Malformed input yields null instead of an error."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    regexp_replace,
    struct,
    substring,
    when,
)

# Device timestamps use the format M/d/yyyy H:m:s. Nearly all devices zero-pad the fields.
DEVICE_TIME_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})( \d\d?:\d\d?:\d\d?)\z"
PADDED_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"

# Spark's cast alone would also accept "NaN", "1d", hex floats and surrounding control characters.
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Fast path for the common case: decimals too short to overflow.
SHORT_DECIMAL_PATTERN = r"\A-?\d{1,99}+\.?\d{0,99}+\z"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite: false for NaN and infinities, null for null."""
    return F.abs(number) < float("inf")


@cache
def to_number(column: str = "value") -> Column:
    """Parse a decimal string column as a finite double, normalizing negative zero to zero."""
    text = col(column)
    number = text.try_cast("double")
    is_valid = text.rlike(SHORT_DECIMAL_PATTERN) | (
        text.rlike(DECIMAL_PATTERN) & is_finite(number)
    )
    return when(is_valid, number + 0.0)


@cache
def to_device_time(column: str = "timestamp1") -> Column:
    """Parse a device timestamp in the session time zone.

    Rearranging the string into ISO order and casting is much faster than parsing with a format.
    """
    text = col(column)
    month, day, year, time = (
        substring(text.cast("binary"), start, length).cast("string")
        for start, length in ((1, 2), (4, 2), (7, 4), (11, 9))
    )
    padded = concat(year, lit("-"), month, lit("-"), day, time)
    reordered = regexp_replace(text, DEVICE_TIME_PATTERN, "$3-$1-$2$4")
    return (
        when(text.rlike(PADDED_TIME_PATTERN), padded)
        .when(text.rlike(DEVICE_TIME_PATTERN), reordered)
        .try_cast("timestamp")
    )


def to_processed_at(column: str = "processed_timestamp") -> Column:
    """Cast an archive row's batch time to a timestamp."""
    return col(column).cast("timestamp")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumn``, Spark inlines an expression into every filter and join key that uses it.
    Generator output is not inlined.
    """
    packed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(packed)))
