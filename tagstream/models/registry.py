"""Versioned on-disk storage for fitted models, with atomic publishing."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.sources.storage import Folder
from tagstream.sources.workspace import unique_name


class ModelRegistry:
    """A folder of versions, each a table with one row per model. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def latest_version(self) -> int:
        """Return the latest version number (starting at 1), or 0 if none is published."""
        dir_names = self._folder.glob("version-*")
        return max(
            (int(name.removeprefix("version-")) for name in dir_names), default=0
        )

    def publish(self, models: DataFrame) -> int:
        """Publish the models as the next version and return its number."""
        staging_dir = unique_name("_attempt")
        models.write.parquet(self._folder / staging_dir)
        version = self.latest_version() + 1
        self._folder.move(staging_dir, f"version-{version}")
        return version

    def load(self, version: int) -> DataFrame:
        """Load the models of a published version."""
        return self._spark.read.parquet(self._folder / f"version-{version}")
