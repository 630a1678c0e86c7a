"""Catalog table reads and writes. Writes always resolve columns by name."""

import json
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from tagstream.functions.names import quoted
from tagstream.operators.joins import null_safe_join_condition
from tagstream.sources.archive import rebalance_by_partition
from tagstream.sources.workspace import (
    OwnedFolder,
    VersionRetention,
    materialize,
    new_scratch_path,
    unique_name,
)

_VERSIONS_SUFFIX = ".versions"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition_path: str) -> str:
    pairs = (segment.split("=") for segment in partition_path.split("/"))
    assignments = (
        f"{quoted(column)} = {_quote_sql_string(unquote(value))}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _insert(name: str, rows: DataFrame) -> None:
    rows.sparkSession.sql(
        f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}", rows=rows
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view, refreshing it first to pick up changes from other processes."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


class Table:
    """A catalog table that is created on first write if it does not exist.

    ``location`` and ``partition_columns`` only apply at creation. Updates rewrite the affected
    partitions to a sibling directory and then change their location in the catalog, so each
    partition is swapped atomically. This requires a plain file-based table (in any format),
    non-null partition columns and a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        partition_columns: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self._location = location
        self._partition_columns = partition_columns
        self._versions = VersionRetention()

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, label: str, *partition_columns: str
    ) -> "Table":
        """Return a uniquely named table in this run's scratch space."""
        return cls(
            spark, unique_name(label), new_scratch_path(spark, label), partition_columns
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType | str) -> "Table":
        """Create the table if it does not exist."""
        if not self.exists():
            columns = schema if isinstance(schema, str) else schema.toNullable().toDDL()
            statement = (
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet"
            )
            if self._partition_columns:
                statement += f" PARTITIONED BY ({', '.join(map(quoted, self._partition_columns))})"
            if self._location:
                statement += f" LOCATION {_quote_sql_string(self._location)}"
            self.spark.sql(statement)
        return self

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        df = read_table(self.spark, self.name)
        return df if columns is None else df.select(*map(quoted, columns))

    def append(self, rows: DataFrame) -> None:
        """Append rows by column name. Missing columns get their default value, usually null."""
        self.create(rows.schema)
        rows.sparkSession.catalog.refreshTable(self.name)
        _insert(self.name, rows)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. Idempotent."""
        if not self.exists():
            self.append(rows)
            return
        rows = materialize(rows)
        existing_df = self._partitions_of(rows)
        join_condition = null_safe_join_condition(existing_df, rows, keys)
        if (
            existing_df.isEmpty()
            or existing_df.join(rows, join_condition, "semi").isEmpty()
        ):
            self.append(rows)
        else:
            unmatched_df = existing_df.join(rows, join_condition, "anti")
            self.replace(unmatched_df.unionByName(rows, allowMissingColumns=True))

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``merge_fn(existing_rows, rows)``."""
        rows = materialize(rows)
        self.replace(merge_fn(self._partitions_of(rows), rows))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        The rows may be derived from the table itself.
        """
        self.create(rows.schema)
        details = self._details()
        partition_columns = details.get("partition_columns", [])
        versions_dir = (
            details["location"].partition(_VERSIONS_SUFFIX + "/")[0] + _VERSIONS_SUFFIX
        )
        version = OwnedFolder(self.spark, versions_dir, "version")
        if partition_columns:
            self._write_beside(rebalance_by_partition(rows, partition_columns), version)
            partitions = version.glob("/".join("*=*" for _ in partition_columns))
            self._point_partitions(version, partitions)
            self._versions.add(version, partitions)
        else:
            self._write_beside(rows, version)
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(version.uri)}"
            )
            self._versions.add(version, [self.name])

    def _write_beside(self, rows: DataFrame, version: OwnedFolder) -> None:
        """Write rows to ``version`` through a staging table with this table's format and layout."""
        staging_table = unique_name("version")
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {_quote_sql_string(version.uri)}"
        )
        try:
            _insert(staging_table, rows)
        finally:
            # The staging table is external, so dropping it keeps its data files.
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _partitions_of(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows of the partitions present in ``rows``."""
        existing_df = self.create(rows.schema).read()
        columns = self._details().get("partition_columns", [])
        if not columns:
            return existing_df
        partition_key = concat_ws(
            "/", *(col(column).cast("string") for column in columns)
        )
        affected_partitions = [
            row[0] for row in rows.select(partition_key).distinct().collect()
        ]
        return existing_df.filter(partition_key.isin(affected_partitions))

    def _point_partitions(self, version: OwnedFolder, partitions: list[str]) -> None:
        existing_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        new_partition_specs = []
        for partition in partitions:
            clause = _partition_clause(partition)
            location = f"LOCATION {_quote_sql_string(version / partition)}"
            if partition in existing_partitions:
                self.spark.sql(f"ALTER TABLE {self.name} {clause} SET {location}")
            else:
                new_partition_specs.append(f"{clause} {location}")
        if new_partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD {' '.join(new_partition_specs)}"
            )
