"""Data skew handling: hot key detection, salting and range-partitioned running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tagstream.sources.workspace import materialize

GROUP_ROWS_SETTING = "spark.tagstream.groupRows"
DEFAULT_GROUP_ROWS = 1_000_000

# Caps the size of the broadcast hot key list. Any key beyond the cap is processed as a regular key,
# and accounts for less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 100_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1, min_splits: int = 1
) -> DataFrame | None:
    """Return keys over the row limit with their split count (``shares``), or None if there are none.

    Each row counts ``row_weight`` times. If ``min_splits`` is greater than 1, every key is split.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    num_splits = greatest(
        ceil(count("*") * row_weight / max_group_rows), lit(min_splits)
    )
    candidates = (
        df.groupBy(*keys).agg(num_splits.alias("shares")).filter(col("shares") > 1)
    )
    hot_keys = materialize(candidates.orderBy(desc("shares")).limit(MAX_HOT_KEYS))
    return None if hot_keys.isEmpty() else hot_keys


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
    broadcast_keys = broadcast(hot_keys.select(key))
    return df.join(broadcast_keys, key, "anti"), df.join(broadcast_keys, key, "semi")


def salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame | None, key: str, hash_col: str
) -> DataFrame:
    """Salt hot keys into task-sized buckets (``share``) by hashing ``hash_col``. Other keys get 0."""
    if hot_keys is None:
        return df.withColumn("share", lit(0).cast("long"))
    salt = pmod(xxhash64(hash_col), coalesce("shares", lit(1)))
    return (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn("share", salt)
        .drop("shares")
    )


def range_partition_hot_keys(
    df: DataFrame, hot_keys: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Repartition hot key rows into task-sized ranges of ``order_cols``, numbered by ``slice``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    num_partitions = hot_keys.agg(F.sum("shares")).first()[0]
    partitioned = df.repartitionByRange(num_partitions, *order_cols)
    return materialize(partitioned.withColumn("slice", spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    key: str,
    order_col: str,
    count_cols: Sequence[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Add per-key ``<count>_so_far`` and ``<count>_total`` columns for each of ``count_cols``.

    Rows must be unique on ``key`` and ``order_col``. Hot keys are summed within range partitions,
    and each partition is then offset by the sums of the preceding ones.
    """

    def with_window_sums(
        input_df: DataFrame, partition_cols: list[str], sort_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        window_frames = {
            "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
            "total": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return input_df.withColumns(
            {
                f"{name}_{suffix}": F.sum(name).over(window_frames[suffix])
                for name in count_cols
                for suffix in window_frames
            }
        )

    if hot_keys is None:
        return with_window_sums(df, [key], order_col)

    regular_df, hot_df = split_by_hot_keys(materialize(df), hot_keys, key)
    partitioned = range_partition_hot_keys(hot_df, hot_keys, [key, order_col])
    partition_sums = partitioned.groupBy(key, "slice").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    partition_offsets = with_window_sums(partition_sums, [key], "slice").select(
        key,
        "slice",
        *(
            (col(f"{name}_so_far") - col(name)).alias(f"{name}_before")
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )
    # The offsets are safe to broadcast: one row per partition, plus at most one per hot key.
    hot_totals = (
        with_window_sums(partitioned, [key, "slice"], order_col)
        .drop(*(f"{name}_total" for name in count_cols))
        .join(broadcast(partition_offsets), [key, "slice"])
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + col(f"{name}_before")
                for name in count_cols
            }
        )
    )
    regular_totals = with_window_sums(regular_df, [key], order_col)
    return regular_totals.unionByName(hot_totals.select(*regular_totals.columns))
