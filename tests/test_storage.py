"""Tests for exports, catalog tables, interrupted writes and scratch space."""

import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tagstream.sources.catalog import Table
from tagstream.sources.csv_files import export_csv, read_csv
from tagstream.sources.publish import append_once
from tagstream.sources.storage import Folder
from tagstream.sources.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    shared_folder,
    unique_name,
)
from tests.compare import assert_same_rows
from tests.failures import InjectedFailure, fail_at_move


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    tokens = ["", " ", '"', ",", "\\", "\n", "\r", "#", "é", "\t", "\x00", "\ufeff"]
    values = [
        None,
        "null",
        "\\N",
        "x" * 100_000,
        *map("".join, itertools.product(tokens, repeat=3)),
    ]
    rows = [*zip(values, reversed(values)), (None, None)]
    df = spark.createDataFrame(rows, "a string, b string")
    export_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), rows)


def test_export_replaces_previous_export_without_deleting_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not part of an export")
    export_csv(spark.range(0, 5, 1, 1), str(tmp_path))
    export_csv(spark.range(7, 8, 1, 1), str(tmp_path))

    assert [part.read_text() for part in tmp_path.glob("*.csv")] == ["id\n7\n"]
    assert_same_rows(read_csv(spark, str(tmp_path), "id long"), [(7,)])
    assert (tmp_path / "_notes.txt").exists()
    assert len(list(tmp_path.glob("_replaced/*/old/*.csv"))) == 1


@pytest.mark.parametrize("move", [0, 1, 2])
def test_append_once_is_idempotent_after_interruption(spark, tmp_path, move):
    folder = Folder(spark, str(tmp_path))
    df = spark.range(0, 6, 1, 2)
    with fail_at_move(move), pytest.raises(InjectedFailure):
        append_once(folder, "batch", df.write.parquet)
    for _ in range(2):
        append_once(folder, "batch", df.write.parquet)
        assert_same_rows(spark.read.parquet(folder.uri), df)


def test_append_resolves_columns_by_name(spark):
    table = Table.in_scratch(spark, "wide").create("c double, a double, b double")
    table.append(spark.createDataFrame([(2.0, 1.0)], "b double, a double"))
    assert_same_rows(table.read(), [(None, 1.0, 2.0)])
    with pytest.raises(AnalysisException):
        table.append(spark.createDataFrame([(1.0,)], "unknown double"))


@pytest.mark.parametrize("partition_columns", [[], ["day"]])
def test_upsert_replaces_matching_keys_and_preserves_other_rows(
    spark, tmp_path, partition_columns
):
    table = Table(
        spark, unique_name("keyed"), str(tmp_path / "it's here"), partition_columns
    )
    day1, day2 = date(2024, 12, 31), date(2025, 1, 1)

    def upsert(*rows):
        table.upsert(
            spark.createDataFrame(rows, "day date, key string, n int"), ["key"]
        )

    upsert((day1, "a", 1), (day1, None, 1), (day2, "b", 1))
    for n in range(2, 6):
        upsert((day1, None, n))
    upsert((day1, "c", 9))

    expected = [(day1, "a", 1), (day1, None, 5), (day2, "b", 1), (day1, "c", 9)]
    assert_same_rows(table.read(["day", "key", "n"]), expected)
    assert len(list(tmp_path.glob("*.versions/*"))) == 2
    assert list((tmp_path / "it's here").rglob("*.parquet"))


@pytest.mark.parametrize(
    ("file_format", "partitioning"), [("json", []), ("orc", ["unit", "day"])]
)
def test_upsert_preserves_table_format_and_partitioning(
    spark, file_format, partitioning
):
    table = Table(spark, unique_name("existing"))
    schema = "id int, n int, unit string, day int"
    existing_rows = [
        (1, 0, "a/b=c", 1),
        (2, 0, "a/b=c", 1),
        (3, 0, "a/b=c", 2),
        (4, 0, "it's", 1),
    ]
    writer = spark.createDataFrame(existing_rows, schema).write
    writer.saveAsTable(table.name, file_format, partitionBy=partitioning)

    updates = [(1, 7, "a/b=c", 1), (5, 7, "it's", 2)]
    table.upsert(spark.createDataFrame(updates, schema), ["id"])
    assert_same_rows(table.read(), existing_rows[1:] + updates)
    assert all(file.endswith(file_format) for file in table.read().inputFiles())


def test_scratch_scope_uses_shared_folder_and_cleans_up_only_its_own_paths(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(new_scratch_path(spark, "x").removeprefix("file:"))
        scoped_path.mkdir()
    assert Path(spark.conf.get("spark.checkpoint.dir")) in scoped_path.parents
    assert not scoped_path.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    def create_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert shared_folder(create_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_stub_session("yarn"))
