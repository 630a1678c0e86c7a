"""Tests for archive maintenance, including failure recovery and idempotency."""

import pytest
from pyspark.sql.functions import lit
from tagstream.functions.clock import next_batch_time
from tagstream.operators import maintenance
from tagstream.operators.mapping import apply_edits, attach_names
from tagstream.plans import files, upkeep
from tagstream.plans.snapshots_sql import SNAPSHOT_REPLAY
from tagstream.plans.upkeep_sql import ARCHIVE_RETENTION_ROLLUP, COMPACTED_PARTITIONS
from tagstream.schemas import DATA_COLUMNS
from tagstream.sources.archive import Archive
from tagstream.sources.catalog import Table
from tagstream.sources.tables import PlantTables
from tagstream.sources.tag_xml import parse_file_readings
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.failures import InjectedFailure, fail_at_move
from tests.plans import executed_plans
from tests.plant import NOON, create_archive_df, minutes, row


@pytest.fixture
def plant(spark, odd_plant):
    return PlantTables(spark, odd_plant)


@pytest.fixture
def two_hours(spark, tmp_path):
    """Create an archive with two partitions of two files each, all holding the same two readings."""
    archive = Archive(spark, str(tmp_path / "the archive"))
    for minute in (0, 1):
        batch_times = [NOON + minutes(minute), NOON + minutes(60 + minute)]
        archive.append(
            create_archive_df(
                spark,
                [
                    row("old", None, n, batch_time)
                    for batch_time in batch_times
                    for n in (1, 2)
                ],
            )
        )
    return archive


def test_compaction_report(spark, odd_plant):
    report_df = upkeep.archive_compaction(spark, odd_plant)
    assert_matches_sql(report_df.drop("files_after"), COMPACTED_PARTITIONS, odd_plant)
    assert set(collect_rows(report_df.select("files_after"))) == {(1,)}


def test_compaction_shuffles_once_and_splits_large_partition(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for minute in range(4):
        rows = [row(f"t{n % 7}", None, n, NOON + minutes(minute)) for n in range(50)]
        archive.append(create_archive_df(spark, rows))
    with executed_plans() as plans:
        maintenance.compact(archive, file_rows=100)
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert "REBALANCE" not in plans[0]
    assert_same_rows(archive.read(), [row(f"t{n % 7}", None, n) for n in range(50)])
    first_df, second_df = (
        spark.read.parquet(path) for path in archive.read().inputFiles()
    )
    for file_df in (first_df, second_df):
        tag_names = [record.tagname for record in file_df.collect()]
        assert tag_names == sorted(tag_names)


@pytest.mark.parametrize("move", [0, 2, 4, 7])
def test_interrupted_compaction_loses_no_readings(two_hours, move):
    expected = [
        row("old", None, n, batch_time)
        for batch_time in (NOON, NOON + minutes(60))
        for n in (1, 2)
    ]
    with fail_at_move(move), pytest.raises(InjectedFailure):
        maintenance.compact(two_hours)
    assert set(collect_rows(two_hours.read())) >= set(expected)

    maintenance.compact(two_hours)
    assert_same_rows(two_hours.read(), expected)
    assert len(two_hours.read().inputFiles()) == 2


def test_rewrite_preserves_concurrently_appended_rows(spark, two_hours):
    snapshot_df = two_hours.read()
    two_hours.append(create_archive_df(spark, [row("new", None, 3)]))
    two_hours.replace(snapshot_df, snapshot_df.withColumn("tagname", lit("rewritten")))
    assert_same_rows(
        two_hours.read().groupBy("tagname").count(), [("new", 1), ("rewritten", 8)]
    )


def test_interrupted_name_refresh_recovers_without_duplicates(spark, two_hours):
    mapping_df = spark.createDataFrame([("1", "new")], "tagid string, tagname string")
    expected = collect_rows(two_hours.read().withColumn("tagname", lit("new")))
    with fail_at_move(4), pytest.raises(InjectedFailure):
        maintenance.refresh_names(two_hours, mapping_df)
    changes_df = maintenance.refresh_names(two_hours, mapping_df)
    assert_same_rows(changes_df, [("1", "new", "new", "current", 8)])
    assert_same_rows(two_hours.read(), expected)


def test_name_refresh_changes_only_tag_names(plant):
    archive = Archive.copy_of(plant.archive)
    changes_df = maintenance.refresh_names(archive, plant.mapping)
    new_names = {(tagno, old): new for tagno, old, new, *_ in collect_rows(changes_df)}
    assert any(old != new for (_, old), new in new_names.items())
    original_rows = collect_rows(plant.archive)
    expected = [
        (tagno, new_names[tagno, old], *rest) for tagno, old, *rest in original_rows
    ]
    assert_same_rows(archive.read(), expected)


def test_interrupted_rollup_recovers_without_loss_or_double_counting(
    spark, plant, odd_plant
):
    archive = Archive.copy_of(plant.archive)
    summaries = Table.in_scratch(spark, "summaries")
    retained_files = sorted(archive.read_recent().inputFiles())
    with fail_at_move(3), pytest.raises(InjectedFailure):
        maintenance.roll_up_expired(archive, summaries)
    for _ in range(2):
        maintenance.roll_up_expired(archive, summaries)
        assert_matches_sql(summaries.read(), ARCHIVE_RETENTION_ROLLUP, odd_plant)
    assert sorted(archive.read().inputFiles()) == retained_files


@pytest.mark.parametrize("move", [0, 1, 2])
@pytest.mark.parametrize("backups_kept", [True, False])
def test_late_rows_merge_into_existing_rollup(spark, tmp_path, move, backups_kept):
    archive = Archive(spark, str(tmp_path / "a"))
    summaries = Table.in_scratch(spark, "summaries")
    recent_row = row("a", None, 0, NOON + minutes(300))
    archive.append(
        create_archive_df(
            spark, [recent_row, *(row("a", None, value) for value in range(8, 13))]
        )
    )
    maintenance.roll_up_expired(archive, summaries)
    if not backups_kept:
        (tmp_path / "a/_replaced").rename(tmp_path / "elsewhere")

    archive.append(create_archive_df(spark, [row("a", None, 7), row("a", None, 10)]))
    with fail_at_move(move), pytest.raises(InjectedFailure):
        maintenance.roll_up_expired(archive, summaries)
    archive.append(create_archive_df(spark, [row("a", None, 13)]))
    maintenance.roll_up_expired(archive, summaries)
    expected_count_and_sum = (7, 70.0) if backups_kept else (8, 80.0)
    assert_same_rows(
        summaries.read(), [(NOON, "a", 8, *expected_count_and_sum, 7.0, 13.0)]
    )
    assert_same_rows(archive.read(), [recent_row])


def test_future_partition_does_not_trigger_expiry(spark, two_hours):
    two_hours.append(
        create_archive_df(spark, [row("a", None, 1, NOON.replace(year=2999))])
    )
    maintenance.roll_up_expired(two_hours, Table.in_scratch(spark, "summaries"))
    assert len(two_hours.hours()) == 3


def test_append_new_readings_is_idempotent(plant):
    archive = Archive.copy_of(plant.archive)
    readings_df = attach_names(parse_file_readings(plant.files), plant.mapping)
    readings_df = readings_df.withColumn("batch_time", next_batch_time("arrived_at"))
    inserted_rows = collect_rows(maintenance.append_new_readings(archive, readings_df))
    assert inserted_rows
    assert maintenance.append_new_readings(archive, readings_df).isEmpty()
    assert_same_rows(archive.read(), collect_rows(plant.archive) + inserted_rows)


def test_ingest_preserves_existing_rows(spark, odd_plant, two_hours):
    original_rows = collect_rows(two_hours.read())
    result_df = files.xml_ingest_to_archive(spark, odd_plant, two_hours.folder.uri)
    assert_same_rows(result_df.filter("year = 2024"), original_rows)
    assert "year=2025/month=1/day=1/hour=3" in two_hours.hours()


def test_partitioning_by_device_hour_preserves_raw_values(plant, tmp_path):
    repartitioned_df = maintenance.write_by_device_hour(plant.archive, str(tmp_path))
    assert_same_rows(
        repartitioned_df.select(*DATA_COLUMNS), plant.archive.select(*DATA_COLUMNS)
    )


def test_corrupt_files_are_quarantined(spark, odd_plant, tmp_path):
    files.landing_file_audit(spark, odd_plant, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        quarantined_df.select("file_name"), [("damaged.xml",), (".cut [off]:1",)]
    )
    assert "content" in quarantined_df.columns


def test_apply_edits_is_idempotent(plant):
    edited_df = apply_edits(plant.mapping, plant.edits)
    assert_same_rows(apply_edits(edited_df, plant.edits), edited_df)
