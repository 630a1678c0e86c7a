"""Concatenate part files written in parallel into one file. No data passes through the driver."""

import shutil
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from tagstream.sources.storage import Folder, for_each_row, task_file_system


def _write_parts_at_offsets(
    spark: SparkSession, folder: Folder, parts: list[str], output_name: str
) -> None:
    _, root = task_file_system(folder.uri)

    def copy_part(part: str, offset: int) -> None:
        with open(f"{root}/{part}", "rb") as source, open(
            f"{root}/{output_name}", "r+b"
        ) as target:
            target.seek(offset)
            shutil.copyfileobj(source, target)

    offsets = list(accumulate(map(folder.size, parts[:-1]), initial=0))
    # Create the file without Hadoop, which would record the checksum of an empty file.
    Path(root, output_name).touch(exist_ok=False)
    for_each_row(
        spark.createDataFrame(pa.table({"part": parts, "offset": offsets})), copy_part
    )


def upload_concatenated(
    spark: SparkSession, folder: Folder, parts: list[str], output_name: str
) -> None:
    """Concatenate the parts in a single task, for stores without concurrent writes to one file."""
    file_system, root = task_file_system(folder.uri)

    def upload(target_name: str) -> None:
        with file_system.open_output_stream(
            f"{root}/{target_name}", compression=None
        ) as target:
            for part in parts:
                with file_system.open_input_stream(
                    f"{root}/{part}", compression=None
                ) as source:
                    shutil.copyfileobj(source, target)

    for_each_row(spark.createDataFrame(pa.table({"name": [output_name]})), upload)


def concatenate(
    spark: SparkSession, folder: Folder, parts: list[str], output_name: str
) -> None:
    """Concatenate ``parts`` in order into the new file ``output_name``. The parts may be removed.

    On a mounted file system, tasks copy the parts directly to their offsets. HDFS relinks their
    blocks. Object stores support neither, so prefer other storage for very large files.
    """
    folder = Folder(spark, folder.real_uri())
    if folder.uri.startswith("file:"):
        _write_parts_at_offsets(spark, folder, parts, output_name)
    elif not folder.relink(parts, output_name):
        upload_concatenated(spark, folder, parts, output_name)
