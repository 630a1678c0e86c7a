"""The landing folder, into which gateways drop their XML files.

A file's arrival is its modification time. Where that is not to be trusted, because files were
copied or are played back, a name like ``20250101T024426.000000Z_<percent-encoded name>`` carries
it instead. Files must appear at once, by rename or upload, and each under a new name.
"""

import os
import re
from collections.abc import Iterator, Sequence
from datetime import timedelta
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    nullif,
    regexp_extract,
    replace,
    timestamp_millis,
    try_to_timestamp,
    try_url_decode,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tagstream.functions.clock import from_micros
from tagstream.sources.arrivals import Arrivals
from tagstream.sources.storage import (
    Folder,
    ListedFile,
    for_each_row,
    task_file_system,
    tasks_can_open,
)
from tagstream.sources.tag_xml import (
    COMPRESSED_NAME_PATTERN,
    PREPARSED_SCHEMA,
    split_into_fragments,
    parse_fragments,
    parse_preparsed_fragments,
    scan_fragments,
    preparse_fragments,
)
from tagstream.sources.workspace import OwnedFolder, materialize

FILE_COLUMNS = ("stored_name", "file_name", "arrived_at")

# Files up to this size are read whole as binary, which is much cheaper than opening each as text.
# Larger and compressed files are read incrementally, so they don't have to fit in memory.
WHOLE_FILE_BYTES_SETTING = "spark.tagstream.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 * 1024 * 1024

# File systems serialize changes to a folder's entries, so tasks sharing a folder block each other.
_FILES_PER_FOLDER = 500

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_CHARACTER_PATTERN = r"[\\*?\[\]{}]"
_UNLIMITED_FILE_AGE = timedelta(days=3_000_000)
_TIMESTAMPED_NAME_PATTERN = r"\A(\d{8}T\d{6}\.\d{6}Z)_(.*)\z"


def _file_columns(stored_name: Column, modified_at: Column) -> list[Column]:
    timestamp_prefix, encoded_name = (
        regexp_extract(stored_name, _TIMESTAMPED_NAME_PATTERN, n) for n in (1, 2)
    )
    parsed_timestamp = try_to_timestamp(
        nullif(timestamp_prefix, lit("")), lit("yyyyMMdd'T'HHmmss.SSSSSSX")
    )
    original_name = when(timestamp_prefix != "", try_url_decode(encoded_name))
    return [
        stored_name.alias("stored_name"),
        coalesce(original_name, stored_name).alias("file_name"),
        coalesce(parsed_timestamp, modified_at).alias("arrived_at"),
    ]


def _source_columns() -> list[Column]:
    stored_name = url_decode(replace("source.file_name", lit("+"), lit("%2B")))
    return _file_columns(stored_name, col("source.file_modification_time"))


def _escape_glob(path: str) -> str:
    return re.sub(_GLOB_CHARACTER_PATTERN, r"\\\g<0>", path)


def _can_read_whole_file(spark: SparkSession, name_col: str, size_col: str) -> Column:
    max_bytes = spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
    return ~col(name_col).rlike(COMPRESSED_NAME_PATTERN) & (
        col(size_col) <= int(max_bytes)
    )


def _split_by_size(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    file_filter: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the XML fragments of small files matching ``file_filter``, and metadata for the rest.

    Both come from a single listing. The remaining files are not read, and only those matching the
    filter have a non-null ``path``.
    """
    files_df = reader.load(paths, format="binaryFile", schema=_BINARY_FILE_SCHEMA)
    files_df = files_df.withColumn("source", col("_metadata")).select(
        "*", *_source_columns()
    )
    read_whole = file_filter & _can_read_whole_file(
        files_df.sparkSession, "source.file_name", "source.file_size"
    )
    small_df = files_df.filter(read_whole).select(
        *FILE_COLUMNS, col("content").cast("string")
    )
    path = when(file_filter, col("path")).alias("path")
    return split_into_fragments(small_df, spread=False), files_df.filter(
        ~read_whole
    ).select(*FILE_COLUMNS, path)


def _read_fragments_in_splits(files_df: DataFrame) -> DataFrame | None:
    """Read XML fragments in parallel from files with a ``path``. Return None if there are none."""
    paths = [
        _escape_glob(file.path) for file in files_df.select("path").dropna().collect()
    ]
    if not paths:
        return None
    return scan_fragments(files_df.sparkSession, paths).select(
        *_source_columns(), "piece"
    )


def read_fragments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the XML fragments of all non-empty files, along with ``FILE_COLUMNS``."""
    small_df, large_files_df = _split_by_size(spark.read, landing_dir, lit(True))
    large_df = _read_fragments_in_splits(large_files_df)
    return small_df if large_df is None else small_df.unionByName(large_df)


def _parse_elements(fragments_df: DataFrame) -> DataFrame:
    return parse_fragments(fragments_df).select(*FILE_COLUMNS, "tagno", "tagdata")


def _load_files(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    file_filter: Column | bool,
) -> DataFrame:
    small_df, remaining_df = _split_by_size(reader, paths, lit(file_filter))
    return _parse_elements(small_df).unionByName(remaining_df, allowMissingColumns=True)


def stream_files(
    spark: SparkSession,
    landing_dir: str,
    max_files: int | None = None,
    file_filter: Column | bool = True,
    max_file_age: timedelta = _UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream incoming files, oldest first, with at most ``max_files`` per micro-batch.

    Only files matching ``file_filter``, a predicate on ``FILE_COLUMNS``, are opened. Spark stops
    tracking and ignores files more than ``max_file_age`` older than the newest. Pass each
    micro-batch to ``materialize_elements``.
    """
    reader = spark.readStream.option(
        "maxFileAge", f"{int(max_file_age.total_seconds())}s"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _load_files(reader, landing_dir, file_filter)


def stream_arrivals(
    arrivals: Arrivals, max_files: int | None = None, file_filter: Column | bool = True
) -> DataFrame:
    """Like ``stream_files``, but avoids per-file lookups and includes old and empty files."""
    file_system, root = task_file_system(arrivals.folder.uri)

    def read_content(name: str) -> bytes:
        with file_system.open_input_file(f"{root}/{name}") as file:
            return file.read()

    def read_and_preparse(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [
                read_content(name) if name else b""
                for name in batch["whole"].to_pylist()
            ]
            yield from preparse_fragments(
                batch.drop_columns("whole"), pa.array(contents, pa.binary())
            )

    listing_df = arrivals.stream(max_files)
    file_filter = lit(file_filter) & (col("size") > 0)
    can_read_whole = _can_read_whole_file(listing_df.sparkSession, "name", "size")
    files_df = listing_df.select(
        "*", *_file_columns(col("name"), timestamp_millis("millis"))
    ).select(
        *FILE_COLUMNS,
        when(
            file_filter & ~can_read_whole, concat(lit(arrivals.folder / ""), "name")
        ).alias("path"),
        when(file_filter & can_read_whole, col("name")).alias("whole"),
    )
    passthrough_schema = files_df.drop("whole").schema
    preparsed_df = files_df.mapInArrow(
        read_and_preparse,
        f"{passthrough_schema.toNullable().toDDL()}, {PREPARSED_SCHEMA}",
    )
    return parse_preparsed_fragments(preparsed_df).select(
        *FILE_COLUMNS, "tagno", "tagdata", "path"
    )


def file_listing_to_df(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    """Convert a file listing to a DataFrame with ``FILE_COLUMNS``."""
    columns = [[file.name for file in files], [file.millis for file in files]]
    table = pa.table(
        columns, schema=pa.schema({"name": pa.string(), "millis": pa.int64()})
    )
    listing_df = spark.createDataFrame(table)
    return listing_df.select(*_file_columns(col("name"), timestamp_millis("millis")))


def read_listed_files(
    spark: SparkSession,
    landing_dir: str,
    files: Sequence[ListedFile],
    file_filter: Column,
) -> DataFrame:
    """Like ``materialize_elements``, but for files from a folder listing, including empty ones."""
    landing = Folder(spark, landing_dir)
    paths = [_escape_glob(landing / file.name) for file in files if file.size]
    empty_files_df = file_listing_to_df(
        spark, [file for file in files if not file.size]
    )
    if not paths:
        return empty_files_df
    parsed_df = materialize_elements(spark, _load_files(spark.read, paths, file_filter))
    return parsed_df.unionByName(empty_files_df, allowMissingColumns=True)


def materialize_elements(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Parse a ``stream_files`` micro-batch once into ``FILE_COLUMNS``, ``tagno`` and ``tagdata``.

    Every non-empty file produces at least one row, even if it has no readings.
    """
    materialized_df = materialize(batch_df, into=spark)
    small_df = materialized_df.drop("path")
    large_df = _read_fragments_in_splits(materialized_df)
    return (
        small_df
        if large_df is None
        else small_df.unionByName(materialize(_parse_elements(large_df)))
    )


def write_landing_files(files_df: DataFrame, landing_dir: str) -> None:
    """Write one landing file per row of ``file_name``, ``arrived_at`` and ``content``."""
    landing = Folder(files_df.sparkSession, landing_dir)
    staging = OwnedFolder(files_df.sparkSession, landing.uri, "_drafts")
    created_dirs = set()
    file_system, root = task_file_system(landing.uri)
    _, staging_root = task_file_system(staging.uri)

    def write_file(name: str, micros: int, content: bytes) -> None:
        timestamp_prefix = f"{from_micros(micros):%Y%m%dT%H%M%S.%fZ}"
        # Spark could mistake extensions other than .xml for a compression codec or a partial copy.
        encoded_name = re.sub(r"\.(?!xml$)", "%2E", quote(name, safe=""))
        folder = f"{staging_root}/{os.getpid()}"
        if folder not in created_dirs:
            file_system.create_dir(folder)
            created_dirs.add(folder)
        temp_path = f"{folder}/.{uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, f"{root}/{timestamp_prefix}_{encoded_name}")

    arrival_micros = unix_micros("arrived_at").alias("micros")
    try:
        for_each_row(
            files_df.select("file_name", arrival_micros, col("content").cast("binary")),
            write_file,
        )
    finally:
        staging.discard()


def move_consumed(files_df: DataFrame, landing_dir: str, consumed_dir: str) -> None:
    """Archive a batch's files by moving each ``stored_name`` to ``consumed_dir``. Idempotent.

    Moves run on the executors unless the store is only accessible through Hadoop. Executors hash
    batches of 1,000 or more files into numbered subfolders, each written by a single task.
    """
    landing, consumed = (
        Folder(files_df.sparkSession, path) for path in (landing_dir, consumed_dir)
    )
    consumed.create()
    if not tasks_can_open(landing.uri):
        names = files_df.select("stored_name").toLocalIterator()
        landing.move_all({name: name for (name,) in names}, into=consumed)
        return

    file_system, source_dir = task_file_system(landing.uri)
    _, target_dir = task_file_system(consumed.uri)
    num_buckets = files_df.count() // _FILES_PER_FOLDER
    created_dirs = {target_dir}

    def move_file(bucket: int, name: str) -> None:
        folder = f"{target_dir}/{bucket}" if num_buckets > 1 else target_dir
        if folder not in created_dirs:
            file_system.create_dir(folder)
            created_dirs.add(folder)
        source_info, target_info = file_system.get_file_info(
            [f"{source_dir}/{name}", f"{folder}/{name}"]
        )
        if source_info.is_file and not target_info.is_file:
            file_system.move(source_info.path, target_info.path)

    name_hash = crc32("stored_name")
    bucket = name_hash % num_buckets if num_buckets > 1 else name_hash
    for_each_row(files_df.select(bucket.alias("share"), "stored_name"), move_file)
