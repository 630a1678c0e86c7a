"""Tests that full-archive jobs scale by increasing task count rather than task size."""

import gzip

import pytest

from tagstream.plans import files, models, quality, signals
from tagstream.session import (
    TASK_ROWS_SETTING,
    tune_shuffle_partitions,
    settings,
    task_count,
    scaled_up_shuffle_partitions,
)
from tests.compare import assert_same_rows
from tests.plans import executed_plans
from tests.plant import NOON, minutes, row, write_plant


def test_tuning_preserves_explicit_partition_count(spark):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 7}
    ):
        tune_shuffle_partitions(spark, 10**9)
        assert task_count(spark) == 7


def test_scaling_up_never_reduces_partitions_or_overrides_explicit_count(session):
    spark = session.newSession()
    spark.conf.set(TASK_ROWS_SETTING, "10")
    tune_shuffle_partitions(spark, 200)
    for row_count, expected in ((300, 30), (100, 20)):
        with scaled_up_shuffle_partitions(spark, row_count):
            assert task_count(spark) == expected
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "7")
    with scaled_up_shuffle_partitions(spark, 300):
        assert task_count(spark) == 7


def test_readings_export_is_gzipped_and_overwrites_previous_output(spark, tmp_path):
    data_dir = write_plant(tmp_path, tag_archive=[row("a", NOON, 1)] * 2)
    for _ in range(2):
        deduplicated_df = quality.readings_dedup(
            spark, data_dir, str(tmp_path / "export")
        )
        assert_same_rows(deduplicated_df.select("value", "copies"), [("1", 2)])
    (part_file,) = (tmp_path / "export").glob("part-*")
    assert gzip.decompress(part_file.read_bytes()).startswith(b"tagno,tagname,")


def test_spike_detection_skips_second_pass_for_unskewed_tags(spark, tmp_path):
    history = [row("a", NOON - minutes(n), n % 2) for n in range(1, 13)]
    data_dir = write_plant(
        tmp_path, tag_archive=[*history, *(row("a", NOON, n) for n in (0, 8, 9))]
    )
    with executed_plans() as plans:
        result = signals.spike_readings(spark, data_dir).toArrow()
    expected = [(8.0, 12, 0.5), (9.0, 12, 0.5)]
    assert_same_rows(
        result.select(["value_number", "history_n", "history_avg"]), expected
    )
    assert len(plans) == 2
    assert not any("Join" in plan for plan in plans)


def test_correlations_pair_series_by_time_chunk_and_preserve_gaps(spark, tmp_path):
    hours_by_tag = {"a": (0, 1, 11, 12, 40), "b": (0, 2, 11, 12, 40, 90)}
    rows = [
        row(tag, NOON + minutes(60 * n), n)
        for tag in hours_by_tag
        for n in hours_by_tag[tag]
    ]
    data_dir = write_plant(
        tmp_path, tag_archive=rows, model_tags=[(1, 0, "a"), (1, 1, "b")]
    )
    with executed_plans() as plans:
        result = models.model_tag_correlations(spark, data_dir).toArrow()
    assert_same_rows(result, [(1, "a", "b", 4, 1.0)])
    assert "interval#" not in plans[-1]
