"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams rerun the same plans every minute, so keep all of their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS = {
    # Lets one task read about 1,000 landing files of a few kilobytes each, instead of about 30.
    "spark.sql.files.openCostInBytes": "128k",
    # Some streams keep hours of readings in state, which may not fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark's default split and shuffle partition sizes target clusters and underuse a single machine.
_LOCAL_MODE_DEFAULTS = {
    "parquet.block.row.count.limit": "50000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "16k",
}

TASK_ROWS_SETTING = "spark.tagstream.taskRows"
DEFAULT_TASK_ROWS = 500_000

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Distinguishes a partition count set by `tune_shuffle_partitions` from a user override.
_TUNED_PARTITIONS_SETTING = "spark.tagstream.fittedPartitions"


def build_session(
    master: str | None = None,
    time_zone: str = "UTC",
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tagstream").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(config or {})).getOrCreate(), time_zone)


def configure(spark: SparkSession, time_zone: str = "UTC") -> SparkSession:
    """Set the session to the plant's time zone and apply defaults for unset config keys."""
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Otherwise Spark launches a separate listing task for each small landing file.
    defaults = _DEFAULTS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    if is_local(spark):
        defaults |= _LOCAL_MODE_DEFAULTS | {"spark.sql.shuffle.partitions": parallelism}
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def is_running(spark: SparkSession) -> bool:
    """Return True unless the session has been stopped."""
    return spark.sparkContext._jsc is not None


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, which AQE would over-coalesce."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING)
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _has_partition_override(spark: SparkSession) -> bool:
    return spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) != spark.conf.get(
        _TUNED_PARTITIONS_SETTING, None
    )


def _partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    return -(
        -row_count // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def reset_shuffle_partitions(spark: SparkSession) -> None:
    """Unset the values set by ``tune_shuffle_partitions``, preserving any user override."""
    if not _has_partition_override(spark):
        spark.conf.unset(_INITIAL_PARTITIONS_SETTING)
    spark.conf.unset(_TUNED_PARTITIONS_SETTING)


def tune_shuffle_partitions(spark: SparkSession, row_count: int) -> None:
    """Scale subsequent shuffles up to one partition per ``spark.tagstream.taskRows`` rows.

    AQE coalesces small partitions but does not split large ones for sorts or aggregations, so with
    a fixed partition count, per-task memory use and spill grow with the input. A user-configured
    initial partition count is left unchanged.
    """
    reset_shuffle_partitions(spark)
    required_partitions = _partition_count_for_rows(spark, row_count)
    if spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) is None and required_partitions > task_count(spark):
        for key in (_INITIAL_PARTITIONS_SETTING, _TUNED_PARTITIONS_SETTING):
            spark.conf.set(key, str(required_partitions))


def scaled_up_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Like ``tune_shuffle_partitions``, but scoped to a ``with`` block and never scaling down."""
    required_partitions = _partition_count_for_rows(spark, row_count)
    if _has_partition_override(spark) or required_partitions <= task_count(spark):
        return nullcontext()
    return settings(
        spark,
        {
            _INITIAL_PARTITIONS_SETTING: required_partitions,
            _TUNED_PARTITIONS_SETTING: required_partitions,
        },
    )


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, unlike ``createDataFrame([])``."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
