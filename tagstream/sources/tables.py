"""The plant's tables, stored as ``<name>.parquet`` in one folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagstream.schemas import TABLE_SCHEMAS
from tagstream.session import (
    configure,
    tune_shuffle_partitions,
    reset_shuffle_partitions,
)
from tagstream.sources.workspace import unique_name

# Input tags of the plant's main model, in the order of its input table.
WANTED_TAGS = tuple(f"U1.AI{number}.PV" for number in range(101, 129))


class PlantTables:
    """Lazily loads the plant's tables. Their timestamps are UTC, so the session is set to UTC."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark, "UTC")
        self._data_dir = data_dir
        reset_shuffle_partitions(spark)

    def fitted(self) -> "PlantTables":
        """Tune shuffle partitions for the full archive. Creating a new instance resets them."""
        tune_shuffle_partitions(self.spark, self.archive.count())
        return self

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    def register(self, name: str) -> str:
        """Register a table as a temporary view and return the view name."""
        view_name = unique_name(name)
        self.read(name).createTempView(view_name)
        return view_name

    @cached_property
    def archive(self) -> DataFrame:
        """Readings ingested so far, as strings, with their hour partition."""
        return self.read("tag_archive")

    @cached_property
    def files(self) -> DataFrame:
        """XML files pending ingestion: file_name, arrived_at, content."""
        return self.read("tag_files")

    @cached_property
    def mapping(self) -> DataFrame:
        """Mapping from tag ID to tag name: tagid, tagname."""
        return self.read("tag_mapping")

    @cached_property
    def description(self) -> DataFrame:
        """Window length per tag: tagname, windowsec (in minutes)."""
        return self.read("tag_description")

    @cached_property
    def edits(self) -> DataFrame:
        """Changes to the mapping: edit_id, tagid, tagname, edited_at."""
        return self.read("mapping_edits")

    @cached_property
    def model_tags(self) -> DataFrame:
        """Each model's ordered inputs: model_id, slot, tagname."""
        return self.read("model_tags")

    @cached_property
    def samples(self) -> DataFrame:
        """Laboratory results: sample_id, model_id, sampled_at, assay."""
        return self.read("lab_samples")
