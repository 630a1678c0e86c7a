"""Skew-aware joins that keep tasks balanced when one key accounts for a large share of the rows.

A table is broadcast only after checking its estimated size. Otherwise hot keys are salted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    FractionalType,
    StringType,
    StructField,
)

from tagstream.operators.skew import find_hot_keys
from tagstream.session import task_count
from tagstream.sources.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.tagstream.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Streaming queries collect and rebroadcast tables on every micro-batch, so their threshold is lower.
BATCH_BROADCAST_BYTES_SETTING = "spark.tagstream.batchBroadcastBytes"
DEFAULT_BATCH_BROADCAST_BYTES = 1024 * 1024

# Per-row and per-field size in a broadcast hash table, excluding variable-length data.
_ROW_BYTES = 48
_FIELD_BYTES = 16

# Several salts may hash to the same task; keeping each salt bucket small limits the imbalance.
_SALTS_PER_SHARE = 8


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Build a join condition on ``columns`` that treats nulls as equal."""
    return [left[name].eqNullSafe(right[name]) for name in columns]


def _has_fixed_width(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, StringType | BinaryType
    )


def _variable_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, AtomicType):
        return octet_length(field.name)
    if isinstance(data_type, ArrayType) and _has_fixed_width(data_type.elementType):
        return array_size(field.name) * _FIELD_BYTES
    return 2 * octet_length(to_json(field.name))


def _broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def max_broadcast_rows(spark: SparkSession, fields: int) -> int:
    """Return how many rows of ``fields`` numeric columns fit within the broadcast threshold."""
    return _broadcast_bytes(spark) // (_ROW_BYTES + _FIELD_BYTES * fields)


def fits_broadcast(df: DataFrame, max_bytes: float = inf) -> bool:
    """Check whether the estimated size is within both ``spark.tagstream.broadcastBytes`` and ``max_bytes``.

    File size is not a reliable estimate, because repetitive data compresses to almost nothing.
    """
    fixed_bytes = count("*") * (_ROW_BYTES + _FIELD_BYTES * len(df.schema))
    variable_fields = [
        field for field in df.schema if not _has_fixed_width(field.dataType)
    ]
    sizes = df.agg(
        fixed_bytes, *(F.sum(_variable_bytes(field)) for field in variable_fields)
    ).first()
    return sum(size or 0 for size in sizes) <= min(
        max_bytes, _broadcast_bytes(df.sparkSession)
    )


def _deterministic_hash(df: DataFrame) -> Column:
    """Build a hash that is stable across task retries and spreads identical rows by partition ID.

    Fractional columns are excluded because floating-point sums depend on summation order.
    """
    hash_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType)
    ]
    return xxhash64(*hash_columns, spark_partition_id())


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: int = 1,
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``skewed`` to spread them across tasks.

    Rows of ``other`` with those keys are replicated per salt, so ``how`` must be inner, left, semi
    or anti. ``weight`` is the expected number of matches per row of ``skewed``.
    """
    on = list(on)
    hot_keys = find_hot_keys(skewed, on, weight)
    if hot_keys is None:
        return skewed.join(other.hint("merge"), on, how)

    def add_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), null_safe_join_condition(df, hot_keys, on), "left"
        )
        salt_count = coalesce(hot_keys["shares"] * _SALTS_PER_SHARE, lit(1))
        return joined.select(df["*"], salt_count.alias("salts"))

    salt = pmod(_deterministic_hash(skewed), "salts")
    exploded_salts = explode(sequence(lit(0), col("salts") - 1))
    left = add_salt_count(skewed).withColumn("salt", salt).drop("salts")
    right = add_salt_count(other).withColumn("salt", exploded_salts).drop("salts")
    return left.join(right.hint("merge"), [*on, "salt"], how).drop("salt")


@dataclass(frozen=True)
class Dimension:
    """A dimension table and whether it is ``small`` enough to broadcast."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, table: "DataFrame | Dimension") -> "Dimension":
        """Wrap a table and check whether it can be broadcast; return an existing ``Dimension`` as is."""
        return table if isinstance(table, cls) else cls(table, fits_broadcast(table))

    @classmethod
    def of_batch(cls, table: DataFrame) -> "Dimension":
        """Wrap a per-batch table, checking its size against ``spark.tagstream.batchBroadcastBytes``."""
        conf = table.sparkSession.conf
        max_bytes = conf.get(
            BATCH_BROADCAST_BYTES_SETTING, str(DEFAULT_BATCH_BROADCAST_BYTES)
        )
        return cls(table, fits_broadcast(table, int(max_bytes)))

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> "Dimension":
        """Apply a filter, projection or aggregation without re-estimating the table's size."""
        return Dimension(transform(self.rows), self.small)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame | Dimension,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join facts to a dimension table, using a broadcast join if it fits and a salted join otherwise.

    Salting needs an extra pass over the facts' join keys, so ``costly`` facts are materialized first.
    """
    dimension = Dimension.of(dimension)
    if dimension.small:
        return facts.join(broadcast(dimension.rows), list(on), how)
    return salted_join(materialize(facts) if costly else facts, dimension.rows, on, how)


def fan_out(
    df: DataFrame, subscribers: DataFrame, on: Sequence[str], by: str
) -> DataFrame:
    """Join each key's rows to all its subscribers, e.g. a tag's history to the models that use it.

    A key with many subscribers multiplies its rows, so the work is distributed before the join: by
    repartitioning on the join keys and ``by`` if the subscribers can be broadcast, else by salting.
    """
    if fits_broadcast(subscribers):
        repartitioned = df.repartition(task_count(df.sparkSession), *on, by)
        return repartitioned.join(broadcast(subscribers), list(on))
    return salted_join(subscribers, df, on, weight=df.select(by).distinct().count())
