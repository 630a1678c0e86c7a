"""File operations on the storage that Spark reads and writes."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_PARALLEL_MOVES = 16


class ListedFile(NamedTuple):
    """A file's name, modification time in epoch milliseconds and size in bytes."""

    name: str
    millis: int
    size: int


class Folder:
    """A folder on any Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(root).toString()

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.uri}/{relative_path}"

    def _path(self, relative_path: str):
        return self._path_class(self / relative_path)

    def relative(self, uri: str) -> str:
        """Return ``uri`` relative to this folder. This is the inverse of the ``/`` operator."""
        if not uri.startswith(self / ""):
            raise ValueError(f"{uri} lies outside {self.uri}")
        return uri[len(self.uri) + 1 :]

    def relative_to_url(self, url: str) -> str:
        """Like ``relative``, for the URL-encoded paths that Spark reports for its input files."""
        return self.relative(self._path_class(unquote(url)).toString())

    def size(self, relative_path: str) -> int:
        return self._fs.getFileStatus(self._path(relative_path)).getLen()

    def exists(self, relative_path: str = "") -> bool:
        return self._fs.exists(self._path(relative_path))

    def create(self, relative_path: str = "") -> None:
        self._fs.mkdirs(self._path(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a Hadoop glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(self.relative(match.getPath().toString()) for match in matches)

    def data_files(self, relative_path: str = "") -> list[str]:
        """Recursively list the non-hidden files in a subfolder, relative to that subfolder."""
        paths = []
        for entry in (
            self._fs.listStatus(self._path(relative_path))
            if self.exists(relative_path)
            else []
        ):
            name = entry.getPath().getName()
            if is_hidden(name):
                continue
            if entry.isDirectory():
                paths += [
                    f"{name}/{child}"
                    for child in self.data_files(f"{relative_path}/{name}")
                ]
            else:
                paths.append(name)
        return sorted(paths)

    def listing(self) -> list[ListedFile]:
        """List the non-hidden files directly in this folder."""
        if tasks_can_open(self.uri):
            # Listing through Hadoop takes several JVM calls per file, which is slow for large folders.
            return list(list_files(self.uri))
        files = (
            ListedFile(
                entry.getPath().getName(), entry.getModificationTime(), entry.getLen()
            )
            for entry in self._fs.listStatus(self._path(""))
            if entry.isFile()
        )
        return [file for file in files if not is_hidden(file.name)]

    def real_uri(self) -> str:
        """Return the folder's URI after resolving symlinks and mount tables."""
        return self._fs.resolvePath(self._path("")).toString()

    def move(self, source: str, target: str, into: "Folder | None" = None) -> None:
        """Rename a file or subfolder, failing if the target exists.

        ``target`` is relative to this folder, or to ``into``, which must be on the same file system.
        """
        into = into or self
        destination = into._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(into / target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {self / source} to {into / target}")

    def move_all(
        self, targets: Mapping[str, str], into: "Folder | None" = None
    ) -> None:
        """Move each source that still exists. Runs in parallel because remote renames are slow."""

        def move_if_exists(source: str) -> None:
            if self.exists(source):
                self.move(source, targets[source], into)

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            futures = [pool.submit(move_if_exists, source) for source in targets]
        for future in futures:
            future.result()

    def set_time(self, relative_path: str, millis: int) -> None:
        self._fs.setTimes(self._path(relative_path), millis, -1)

    def read_text(self, relative_path: str) -> str:
        with closing(self._fs.open(self._path(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._fs.create(self._path(relative_path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def relink(self, parts: list[str], output_name: str) -> bool:
        """Concatenate files without copying data (e.g. on HDFS). Return False if unsupported."""
        if not self._fs.hasPathCapability(self._path(""), "fs.capability.paths.concat"):
            return False
        first_part, *remaining_parts = [part for part in parts if self.size(part)]
        source_paths = self._gateway.new_array(self._path_class, len(remaining_parts))
        for index, part in enumerate(remaining_parts):
            source_paths[index] = self._path(part)
        self._fs.concat(self._path(first_part), source_paths)
        self.move(first_part, output_name)
        return True


class HighWaterMark:
    """An integer high-water mark, stored as a file name so that a single rename advances it."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def get(self) -> int | None:
        return max(map(int, self._folder.data_files()), default=None)

    def raise_to(self, value: int) -> None:
        current = self.get()
        if current is None:
            self._folder.write_text(str(value), "")
        elif value > current:
            self._folder.move(str(current), str(value))


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores a file or folder with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def task_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to an Arrow file system and path, as Python tasks can't use Hadoop."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def _iter_entries(uri: str) -> Iterator[arrow_fs.FileInfo]:
    file_system, root = task_file_system(uri)
    if isinstance(file_system, arrow_fs.LocalFileSystem):
        # Arrow would load the whole listing into memory, at several hundred bytes per file.
        with os.scandir(root) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(arrow_fs.FileSelector(root))


def list_files(uri: str) -> Iterator[ListedFile]:
    """Like ``Folder.listing``, but lazy and without Hadoop. Requires a store that Arrow can access."""
    files = (
        ListedFile(e.base_name, e.mtime_ns // 10**6, e.size)
        for e in _iter_entries(uri)
        if e.is_file
    )
    return (file for file in files if not is_hidden(file.name))


def tasks_can_open(uri: str) -> bool:
    """Return whether Arrow supports this store and has permission to access it."""
    try:
        file_system, path = task_file_system(uri)
        file_system.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def for_each_row(df: DataFrame, row_fn: Callable[..., None]) -> None:
    """Call ``row_fn`` with each row's values on the executors, partitioning by the first column.

    Tasks may be retried, so ``row_fn`` must be idempotent.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                row_fn(*(value.as_py() for value in values))
            yield pa.record_batch({"done": [batch.num_rows]})

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    row_counts_df = df.repartition(num_partitions, df.columns[0]).mapInArrow(
        process_batches, "done long"
    )
    row_counts_df.write.format("noop").mode("append").save()
