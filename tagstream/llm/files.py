"""Helpers for reading and writing files on shared storage from Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import SparkSession

from tagstream.sources.storage import Folder, task_file_system

_MAX_MAPPED_FILES = 4096
_MAX_IN_MEMORY_FILES = 8


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create a task output folder, raising ``FileExistsError`` if it already has data files."""
    folder = Folder(spark, path)
    if folder.data_files():
        raise FileExistsError(folder.uri)
    folder.create()
    return folder


@contextmanager
def task_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write, so a failed task can be retried safely."""
    file_system, path = task_file_system(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Write named arrays to an uncompressed Arrow IPC file and return the data size in bytes."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(a)], a)
        for name, a in arrays.items()
    }
    batch = pa.record_batch(columns)
    with task_output(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)
    return batch.nbytes


def is_mounted(uri: str) -> bool:
    return isinstance(task_file_system(uri)[0], LocalFileSystem)


def array_reader(folder_uri: str) -> Callable[[str], dict[str, np.ndarray]]:
    """Return an LRU-cached ``load_arrays`` by file name, with a small cache unless using mmap."""
    cache_size = _MAX_MAPPED_FILES if is_mounted(folder_uri) else _MAX_IN_MEMORY_FILES
    return lru_cache(cache_size)(lambda name: load_arrays(f"{folder_uri}/{name}"))


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load a ``write_arrays`` file: memory-mapped if locally mounted, otherwise read in full."""
    file_system, path = task_file_system(uri)
    open_file = pa.memory_map if is_mounted(uri) else file_system.open_input_file
    with open_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
