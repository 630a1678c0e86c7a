"""Validation and maintenance jobs for the mapping and description tables."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators.aliases import alias_groups
from tagstream.operators.mapping import (
    apply_edits,
    find_configuration_problems,
    build_mapping_history,
    find_name_collisions,
)
from tagstream.sources.catalog import Table
from tagstream.sources.tables import PlantTables


def dimension_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension table problems that would drop, duplicate or sum a tag's readings."""
    plant = PlantTables(spark, data_dir)
    return find_configuration_problems(plant.mapping, plant.description)


def column_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag names that would map to the same column of a wide table."""
    return find_name_collisions(PlantTables(spark, data_dir).mapping)


def mapping_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mapping as a table and merge the renames, inserts and deletes into it."""
    plant = PlantTables(spark, data_dir)
    table = Table.in_scratch(spark, "mapping")
    table.create("tagid string, tagname string, edited_at timestamp").append(
        plant.mapping
    )
    table.replace(apply_edits(table.read(), plant.edits))
    return table.read()


def mapping_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag ID's name history, with the range of batches each name was valid for."""
    plant = PlantTables(spark, data_dir)
    return build_mapping_history(plant.mapping, plant.edits)


def tag_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tag IDs linked by current or historical names to track instruments across renames."""
    plant = PlantTables(spark, data_dir)
    configured_names = plant.mapping.union(plant.edits.select("tagid", "tagname"))
    return alias_groups(
        configured_names.union(plant.archive.select("tagno", "tagname"))
    )
