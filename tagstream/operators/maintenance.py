"""Archive maintenance jobs. Each job is safe to rerun after an interruption."""

from datetime import timedelta
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    date_trunc,
    input_file_name,
    least,
    lit,
    nullif,
    pmod,
    to_timestamp,
    when,
    xxhash64,
)

from tagstream.functions.clock import partition_start
from tagstream.functions.parsing import (
    to_device_time,
    to_number,
    to_processed_at,
    with_columns_evaluated_once,
)
from tagstream.operators.joins import null_safe_join_condition, join_dimension
from tagstream.operators.readings import (
    deduplicate_with_counts,
    deduplicate_readings,
    named,
    reading_hash,
)
from tagstream.schemas import (
    ARCHIVE_DATA_SCHEMA,
    DATA_COLUMNS,
    LOOKBACK_HOURS,
    PARTITION_COLUMNS,
    READING_KEY,
)
from tagstream.sources.archive import (
    Archive,
    rebalance_by_partition,
    hour_partition_path,
    hour_folder_start,
    partitioned_writer,
    to_archive_rows,
)
from tagstream.sources.catalog import Table
from tagstream.sources.publish import BACKUP_DIR, finish_replacement
from tagstream.sources.workspace import materialize, unique_name

# The ``device_hour`` partition value for rows whose device time can't be parsed.
UNREADABLE = "unreadable"
_DEVICE_HOUR_FORMAT = "yyyy-MM-dd-HH"

SUMMARY_SCHEMA = (
    "hour_start timestamp, tagname string, row_count long, n long, "
    "value_sum double, value_min double, value_max double"
)
_SUMMARY_KEY = ["hour_start", "tagname"]
_PENDING_ROLL_UP_DIR = "_rolling_up"
_ROLL_UP_BACKUP_DIR = f"{BACKUP_DIR}/hours"


def _prepare_rewrite(archive: Archive) -> None:
    if archive.folder.exists(_PENDING_ROLL_UP_DIR):
        raise RuntimeError(
            "A roll-up was interrupted; run it again before rewriting the archive"
        )
    finish_replacement(archive.folder)


def append_new_readings(archive: Archive, named_readings: DataFrame) -> DataFrame:
    """Append the first occurrence of each reading not already archived, and return the appended rows."""
    incoming = materialize(deduplicate_with_counts(to_archive_rows(named_readings)))
    # Only rows matching an incoming device time can be duplicates, so prefilter to reduce the shuffle.
    time_hash = xxhash64("timestamp1").alias("clock")
    archived = archive.read().select(*READING_KEY, time_hash)
    incoming_hashes = materialize(incoming.select(time_hash).distinct())
    existing = deduplicate_readings(
        join_dimension(archived, incoming_hashes, ["clock"], "semi")
    )

    incoming, existing = (
        df.withColumn("digest", reading_hash()) for df in (incoming, existing)
    )
    unmatched = incoming.join(
        existing,
        null_safe_join_condition(incoming, existing, ["digest", *READING_KEY]),
        "anti",
    )
    new_rows = materialize(
        to_archive_rows(unmatched.withColumn("batch_time", to_processed_at()))
    )
    archive.append(new_rows)
    return new_rows


def _repartition_by_file(df: DataFrame, file_rows: int) -> DataFrame:
    """Repartition to one task per output ``file``, colocating duplicates within each archive partition."""
    per_file = df.withColumn("old", input_file_name()).groupBy(
        *PARTITION_COLUMNS, "old"
    )
    target_file_count = least(ceil(F.sum("count") / file_rows), count("*"))
    layout, total_files = [], 0
    for *partition, file_count in (
        per_file.count().groupBy(*PARTITION_COLUMNS).agg(target_file_count).collect()
    ):
        layout.append((*partition, total_files, file_count))
        total_files += file_count
    schema = ", ".join(f"{name} int" for name in (*PARTITION_COLUMNS, "first", "files"))
    layout_df = broadcast(df.sparkSession.createDataFrame(layout, schema))
    file_id = col("first") + pmod(F.hash(*READING_KEY), "files")
    with_file_id = df.join(layout_df, list(PARTITION_COLUMNS)).select(
        *df.columns, file_id.alias("file")
    )
    return with_file_id.repartitionById(max(total_files, 1), "file")


def compact(
    archive: Archive, hours: list[str] | None = None, file_rows: int = 2_000_000
) -> None:
    """Compact and deduplicate partitions, keeping each reading's earliest row per partition.

    Duplicates across partitions are kept so that snapshots don't change: later ones stay in the
    lookback window after the first has left it. Each file holds up to about ``file_rows`` rows,
    unless that would increase the file count. Rows are shuffled once, and the deduplication sort
    also orders them by tag, which enables data skipping for queries on a few tags.
    """
    _prepare_rewrite(archive)
    df = archive.read(hours)
    deduplicated = deduplicate_with_counts(
        _repartition_by_file(df, file_rows), *PARTITION_COLUMNS, "file"
    )
    sorted_df = deduplicated.sortWithinPartitions(*PARTITION_COLUMNS, "file", "tagname")
    archive.replace(df, sorted_df.drop("file", "copies"))


def partition_sizes(archive: Archive) -> DataFrame:
    """Count the ``rows``, distinct ``batches`` and data ``files`` in each partition."""
    with_file_name = archive.read().withColumn("file", input_file_name())
    counts = with_file_name.groupBy(
        *PARTITION_COLUMNS, "file", "processed_timestamp"
    ).count()
    return counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("rows"),
        count_distinct(to_processed_at()).alias("batches"),
        count_distinct("file").alias("files"),
    )


def hourly_summaries(df: DataFrame, already_counted: DataFrame) -> DataFrame:
    """Return the row count and the count, sum, min and max of distinct readings per partition and tag.

    Readings that also appear in ``already_counted`` contribute only to the row count.
    """
    combined = df.withColumn("new", lit(True)).union(
        already_counted.withColumn("new", lit(False))
    )
    readings = combined.groupBy(*PARTITION_COLUMNS, *READING_KEY).agg(
        count_if("new").alias("rows"), bool_and("new").alias("new")
    )
    summaries = (
        with_columns_evaluated_once(
            readings.filter(col("rows") > 0), number=when(col("new"), to_number())
        )
        .groupBy(*PARTITION_COLUMNS, "tagname")
        .agg(
            F.sum("rows").alias("row_count"),
            count("number").alias("n"),
            F.sum("number").alias("value_sum"),
            F.min("number").alias("value_min"),
            F.max("number").alias("value_max"),
        )
    )
    return summaries.select(partition_start().alias("hour_start"), "*").drop(
        *PARTITION_COLUMNS
    )


def _plan_roll_up(archive: Archive, summaries: Table, hours: list[str]) -> None:
    """Stage a roll-up by writing the updated summaries for ``hours`` and a manifest of their files."""
    df = archive.read(hours)
    # A late-arriving file can recreate a partition that was already rolled up.
    rolled_up = Archive(archive.spark, archive.folder / _ROLL_UP_BACKUP_DIR).read(hours)
    increments = hourly_summaries(df, rolled_up.select(df.columns))
    hour_starts = [
        lit(str(hour_folder_start(hour))).cast("timestamp") for hour in hours
    ]
    existing = (
        summaries.create(SUMMARY_SCHEMA)
        .read(increments.columns)
        .filter(col("hour_start").isin(hour_starts))
    )
    sum_aggs = [F.sum("row_count"), F.sum("n"), F.sum("value_sum")]
    min_max_aggs = [F.min("value_min"), F.max("value_max")]
    merged = (
        increments.union(existing).groupBy(*_SUMMARY_KEY).agg(*sum_aggs, *min_max_aggs)
    )

    staging_dir = unique_name("_attempt")
    merged.toDF(*increments.columns).write.parquet(archive.folder / staging_dir)
    files = map(archive.folder.relative_to_url, df.inputFiles())
    archive.folder.write_text(f"{staging_dir}/_files", "\n".join(sorted(files)))
    archive.folder.move(staging_dir, _PENDING_ROLL_UP_DIR)


def _finish_roll_up(archive: Archive, summaries: Table) -> None:
    """Commit the pending roll-up, if any. Files appended after it was staged are left in place."""
    folder = archive.folder
    if not folder.exists(_PENDING_ROLL_UP_DIR):
        return
    staged = archive.spark.read.schema(SUMMARY_SCHEMA).parquet(
        folder / _PENDING_ROLL_UP_DIR
    )
    summaries.upsert(staged, _SUMMARY_KEY)
    run_dir = f"run={unique_name('roll_up')}"
    for hour, paths in groupby(
        folder.read_text(f"{_PENDING_ROLL_UP_DIR}/_files").splitlines(), dirname
    ):
        file_names, backup_dir = (
            list(map(basename, paths)),
            f"{_ROLL_UP_BACKUP_DIR}/{hour}/{run_dir}",
        )
        if folder.data_files(hour) == file_names:
            folder.move(hour, backup_dir)
        else:
            folder.move_all(
                {f"{hour}/{name}": f"{backup_dir}/{name}" for name in file_names}
            )
    folder.move(_PENDING_ROLL_UP_DIR, f"{BACKUP_DIR}/{unique_name('summaries')}")


def roll_up_expired(
    archive: Archive, summaries: Table, retention_hours: int = LOOKBACK_HOURS
) -> None:
    """Roll up expired partitions into the summaries and move them to the backup directory.

    A partition expires when it is more than ``retention_hours`` older than the latest one.
    Future-dated partitions don't count as the latest, so they can't cause others to expire.
    """
    finish_replacement(archive.folder)
    _finish_roll_up(archive, summaries)
    hour_starts = {hour: hour_folder_start(hour) for hour in archive.hours()}
    now = archive.spark.sql("SELECT localtimestamp()").first()[0]
    latest = max((start for start in hour_starts.values() if start <= now), default=now)
    expired = [
        hour
        for hour in hour_starts
        if latest - hour_starts[hour] > timedelta(hours=retention_hours)
    ]
    _plan_roll_up(archive, summaries, expired)
    _finish_roll_up(archive, summaries)


def name_changes(df: DataFrame, mapping: DataFrame, *group_columns: str) -> DataFrame:
    """Return the up-to-date name, rename ``status`` and ``row_count`` per tag ID and stored name."""
    stored_names = df.groupBy(
        *group_columns, "tagno", col("tagname").alias("old_name")
    ).agg(count("*").alias("row_count"))
    mapped_names = (
        named(mapping).select(col("tagid").alias("tagno"), "tagname").distinct()
    )
    names_per_id = mapped_names.groupBy("tagno").agg(
        count("*").alias("names"), F.min("tagname").alias("name")
    )
    current_names = mapped_names.withColumnRenamed("tagname", "old_name").withColumn(
        "current", lit(True)
    )
    status = (
        when(col("current"), "current")
        .when(col("names") == 1, "renamed")
        .when(col("names") > 1, "ambiguous")
        .otherwise("orphan")
    )
    new_name = when(status == "renamed", col("name")).otherwise(col("old_name"))
    return (
        join_dimension(stored_names, names_per_id, ["tagno"], "left")
        .join(current_names, ["tagno", "old_name"], "left")
        .select(
            *group_columns,
            "tagno",
            "old_name",
            new_name.alias("new_name"),
            status.alias("status"),
            "row_count",
        )
    )


def refresh_names(archive: Archive, mapping: DataFrame) -> DataFrame:
    """Apply and return ``name_changes``, rewriting only the partitions that contain renamed rows."""
    _prepare_rewrite(archive)
    changes = materialize(name_changes(archive.read(), mapping, *PARTITION_COLUMNS))
    renamed = changes.filter(col("status") == "renamed")
    hours = [
        row[0]
        for row in renamed.select(hour_partition_path(partition_start()))
        .distinct()
        .collect()
    ]
    if hours:
        df = archive.read(hours)
        updated = join_dimension(
            df, renamed.select("tagno", "new_name").distinct(), ["tagno"], "left"
        )
        updated = updated.withColumn("tagname", coalesce("new_name", "tagname"))
        archive.replace(df, updated.select(*df.columns))
    return changes.groupBy("tagno", "old_name", "new_name", "status").agg(
        F.sum("row_count").alias("row_count")
    )


def write_by_device_hour(df: DataFrame, path: str) -> DataFrame:
    """Write rows to ``path`` partitioned by ``device_hour`` (event time), and read the result back."""
    hour = coalesce(date_format(to_device_time(), _DEVICE_HOUR_FORMAT), lit(UNREADABLE))
    rebalanced = rebalance_by_partition(
        df.select(*DATA_COLUMNS, hour.alias("device_hour")), ["device_hour"]
    )
    partitioned_writer(rebalanced, ["device_hour"])(path)
    return df.sparkSession.read.schema(
        f"{ARCHIVE_DATA_SCHEMA}, device_hour string"
    ).parquet(path)


def device_hour_report(df: DataFrame) -> DataFrame:
    """Count rows, moved rows, source partitions and tags per ``write_by_device_hour`` partition."""
    source_hour = date_trunc("hour", to_processed_at()).alias("source")
    counts = df.groupBy("device_hour", source_hour, "tagname").count()
    valid_hour = nullif(col("device_hour"), lit(UNREADABLE))
    counts = counts.withColumn(
        "device_hour", to_timestamp(valid_hour, _DEVICE_HOUR_FORMAT)
    )
    moved_count = when(col("source") == col("device_hour"), 0).otherwise(col("count"))
    return counts.groupBy("device_hour").agg(
        F.sum("count").alias("row_count"),
        F.sum(moved_count).alias("moved_rows"),
        count_distinct("source").alias("source_partitions"),
        count_distinct("tagname").alias("tags"),
    )
