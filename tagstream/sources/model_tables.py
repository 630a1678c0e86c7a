"""One wide Parquet table per model, with a column added whenever a new tag starts reporting.

Each model has a different schema, so Spark's writer would need one job per model. Instead, columns
are tracked as rows in a registry and tasks write the tables directly, so one job covers all models.
"""

from collections.abc import Iterable
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    lower,
    row_number,
    sha2,
    struct,
    substring,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tagstream.functions.clock import DAY, MICROS, MINUTE, floor_to_multiple
from tagstream.functions.names import quoted, to_column_name
from tagstream.operators.groups import Columns, map_groups
from tagstream.operators.joins import join_dimension, salted_join
from tagstream.sources.catalog import Table
from tagstream.sources.storage import Folder, is_hidden, task_file_system
from tagstream.sources.workspace import materialize

COLUMN_REGISTRY_SCHEMA = "model_id long, tagname string, column_name string, position int, first_seen timestamp"


def _data_files(
    file_system: arrow_fs.FileSystem, folder: str
) -> list[arrow_fs.FileInfo]:
    """List a table's data files, named by their min and max timestamps in epoch microseconds."""
    listing = file_system.get_file_info(
        arrow_fs.FileSelector(folder, allow_not_found=True)
    )
    return [file for file in listing if not is_hidden(file.base_name)]


def _pivot(
    timestamps: np.ndarray, series: Iterable[tuple[str, np.ndarray, np.ndarray]]
) -> pa.Table:
    """Pivot ``(name, timestamps, values)`` series into a wide table with one column per series."""
    columns = {"datetimeval": pa.array(timestamps, pa.timestamp("us", "UTC"))}
    for name, series_timestamps, values in series:
        aligned_values = np.full(len(timestamps), np.nan)
        aligned_values[np.searchsorted(timestamps, series_timestamps)] = values
        columns[name] = pa.array(aligned_values, from_pandas=True)
    return pa.table(columns)


class ModelTables:
    """Per-model tables in ``<path>/model-<id>``, with a column registry in ``<path>/columns``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._folder.create("columns")

    def columns(self) -> DataFrame:
        """Read the column registry. A column's name and ``position`` never change."""
        return self.spark.read.schema(COLUMN_REGISTRY_SCHEMA).parquet(
            self._folder / "columns"
        )

    def append(self, features_df: DataFrame, model_tags_df: DataFrame) -> None:
        """Append rows of ``tagname``, ``datetimeval`` and ``feature`` to each model using the tag.

        Snapshots must arrive in time order. Those already in a table are skipped, so an
        interrupted append is safe to retry.
        """
        # Join one row per tag and day to the models, which is far cheaper than one row per value.
        micros = unix_micros("datetimeval")
        points = collect_list(struct(micros.alias("micros"), "feature"))
        daily_df = materialize(
            features_df.groupBy(
                "tagname", floor_to_multiple(micros, DAY * MICROS).alias("day")
            ).agg(
                F.min("datetimeval").alias("first_seen"),
                points["micros"].alias("micros"),
                points["feature"].alias("values"),
            )
        )
        first_seen_df = daily_df.groupBy("tagname").agg(
            F.min("first_seen").alias("first_seen")
        )
        inputs_df = model_tags_df.select("model_id", "tagname").distinct()
        self._register_new_tags(join_dimension(inputs_df, first_seen_df, ["tagname"]))
        column_names_df = self.columns().select("model_id", "tagname", "column_name")
        self._write(
            salted_join(column_names_df, daily_df, ["tagname"], weight=DAY // MINUTE)
        )

    def _register_new_tags(self, first_seen_df: DataFrame) -> None:
        registry_df = self.columns()
        new_tags_df = first_seen_df.join(registry_df, ["model_id", "tagname"], "anti")
        sort_keys = [asc_nulls_last("position"), "first_seen", "tagname"]
        base_name = to_column_name()
        model_window = Window.partitionBy("model_id").orderBy(*sort_keys)
        name_window = Window.partitionBy("model_id", lower(base_name)).orderBy(
            *sort_keys
        )
        is_name_available = (row_number().over(name_window) == 1) & ~base_name.isin(
            "datetimeval", ""
        )
        # Add a hash suffix on name collisions so that different tags never share a column.
        suffixed_name = concat_ws(
            "_", base_name, substring(sha2("tagname", 256), 1, 12)
        )
        assigned_df = registry_df.unionByName(
            new_tags_df, allowMissingColumns=True
        ).select(
            "model_id",
            "tagname",
            when(is_name_available, base_name)
            .otherwise(suffixed_name)
            .alias("column_name"),
            row_number().over(model_window).alias("position"),
            "first_seen",
            col("column_name").isNull().alias("is_new"),
        )
        assigned_df.where("is_new").drop("is_new").write.mode("append").parquet(
            self._folder / "columns"
        )

    def _write(self, daily_df: DataFrame) -> None:
        file_system, root = task_file_system(self._folder.uri)

        def write_daily_file(model, column_name, micros, values) -> Columns:
            folder = f"{root}/model-{model[0]}"
            timestamps = np.unique(np.concatenate(micros))
            is_new = np.ones(len(timestamps), bool)
            for file in _data_files(file_system, folder):
                min_micros, max_micros = map(
                    int, file.base_name.removesuffix(".parquet").split("_")
                )
                is_new &= (timestamps < min_micros) | (timestamps > max_micros)
            if is_new.any():
                wide_table = _pivot(
                    timestamps, zip(column_name, micros, values)
                ).filter(is_new)
                temp_path = f"{folder}/.{uuid4().hex}"
                file_system.create_dir(folder)
                pq.write_table(wide_table, temp_path, filesystem=file_system)
                file_system.move(
                    temp_path,
                    f"{folder}/{timestamps[is_new][0]}_{timestamps[is_new][-1]}.parquet",
                )
            return {"written": [is_new.sum()]}

        model = col("model_id").alias("model")
        series_df = daily_df.select(
            "model_id", "day", model, "column_name", "micros", "values"
        )
        row_counts_df = map_groups(
            series_df, ["model_id", "day"], write_daily_file, "written long"
        )
        row_counts_df.write.format("noop").mode("append").save()

    def schema(self, model_id: int) -> StructType:
        """Return a model's schema, with columns ordered by when their tags first reported."""
        schema = StructType().add("datetimeval", "timestamp")
        model_columns_df = self.columns().where(col("model_id") == model_id)
        for column in model_columns_df.orderBy("position").collect():
            schema.add(column.column_name, "double")
        return schema

    def read(self, model_id: int) -> DataFrame:
        """Read a model's table. A column is null in rows written before it was added."""
        path = self._folder / f"model-{model_id}"
        return self.spark.read.schema(self.schema(model_id)).parquet(path)

    def register(self, model_id: int, table_name: str) -> Table:
        """Register a model's table in the catalog, or add any new columns if it already exists."""
        schema = self.schema(model_id)
        table = Table(
            self.spark, table_name, self._folder / f"model-{model_id}"
        ).create(schema)
        existing_columns = table.read().columns
        new_columns = [
            f"{quoted(column)} double"
            for column in schema.names
            if column not in existing_columns
        ]
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS ({', '.join(new_columns)})"
            )
        return table

    def describe(self) -> DataFrame:
        """Return the registry with table row counts and per-column non-null counts and means."""
        file_system, root = task_file_system(self._folder.uri)

        def list_files(model) -> Columns:
            paths = [
                file.path
                for file in _data_files(file_system, f"{root}/model-{model[0]}")
            ]
            return {"path": paths, "file": paths}

        def compute_file_stats(file) -> Columns:
            wide_table = pq.ParquetFile(file[0], filesystem=file_system).read(
                use_threads=False
            )
            return {
                "column_name": wide_table.column_names,
                "filled": [
                    len(column) - column.null_count for column in wide_table.columns
                ],
                "total": [
                    None,
                    *(pc.sum(column).as_py() for column in wide_table.columns[1:]),
                ],
            }

        registry_df = self.columns()
        models_df = registry_df.select("model_id", col("model_id").alias("model"))
        files_df = map_groups(
            models_df, ["model_id"], list_files, "path string, file string"
        )
        stats_schema = "column_name string, filled long, total double"
        stats_df = (
            map_groups(files_df, ["model_id", "path"], compute_file_stats, stats_schema)
            .groupBy("model_id", "column_name")
            .agg(
                F.sum("filled").alias("filled"),
                try_divide(F.sum("total"), F.sum("filled")).alias("avg"),
            )
        )
        # The timestamp column is never null, so the highest non-null count is the row count.
        snapshot_count = (
            F.max("filled").over(Window.partitionBy("model_id")).alias("snapshots")
        )
        stats_df = stats_df.select(
            "model_id", "column_name", snapshot_count, "filled", "avg"
        )
        return registry_df.join(stats_df, ["model_id", "column_name"])
