"""Working folders owned by the current run. This package never deletes anything else."""

import tempfile
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tagstream.session import is_local
from tagstream.sources.storage import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def unique_name(label: str) -> str:
    """Generate a folder or table name that is unique across runs."""
    return f"{label}_{uuid4().hex[:16]}"


class OwnedFolder(Folder):
    """A new, uniquely named folder under ``parent`` that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{unique_name(label)}")
        self.create()

    def discard(self) -> None:
        self._fs.delete(self._path(""), True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path(""))


class VersionRetention:
    """Retention policy that limits the disk usage of data rewritten in every batch.

    A folder is deleted once every item in it has two newer versions, so readers of the previous
    version can finish. Versions written by earlier runs are never deleted.
    """

    def __init__(self) -> None:
        self._recent: dict[Hashable, deque[OwnedFolder]] = defaultdict(deque)
        self._uses: dict[OwnedFolder, int] = {}

    def add(self, folder: OwnedFolder, keys: list[Hashable]) -> None:
        """Register ``folder`` as holding the latest version of each item in ``keys``."""
        self._uses[folder] = len(keys)
        for key in keys:
            versions = self._recent[key]
            versions.append(folder)
            if len(versions) > 2:
                self._release(versions.popleft())

    def _release(self, folder: OwnedFolder) -> None:
        self._uses[folder] -= 1
        if not self._uses[folder]:
            del self._uses[folder]
            folder.discard()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


@cache
def _run_folder(spark: SparkSession, parent: str) -> OwnedFolder:
    folder = OwnedFolder(spark, parent, "tagstream")
    folder.discard_on_exit()
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new shared storage path, deleted when the application or ``scratch_scope`` ends."""
    return (_scope.get() or _run_folder(spark, shared_folder(spark))) / unique_name(
        label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Streaming jobs must do this for each batch."""
    folder = OwnedFolder(spark, _run_folder(spark, shared_folder(spark)).uri, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(df: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Checkpoint a DataFrame to Parquet, truncating its lineage. The data survives executor loss."""
    spark = into or df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
