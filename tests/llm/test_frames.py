"""Test that all join strategies attach the same results to documents while limiting shuffle."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tagstream.llm import frames
from tagstream.llm.frames import attach_results, materialize_and_free_shuffle
from tagstream.operators.joins import BROADCAST_BYTES_SETTING, salted_join
from tagstream.session import settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import add_conflicting_columns

BROADCAST_LIMITS = {"results": 10**6, "their Bloom filter": 5000, "nothing": 0}


@pytest.fixture
def docs(spark):
    """Return skewed documents: a third share the same text, and a few have null text."""
    text = when(col("id") % 3 == 0, 0).when(col("id") % 100 > 0, col("id"))
    return add_conflicting_columns(
        spark.range(0, 9000, 1, 12).withColumn("text", text.cast("string"))
    )


def create_lookup_results(spark, key_range: range):
    ids_df = spark.range(key_range.start, key_range.stop, key_range.step)
    return materialize_and_free_shuffle(
        ids_df.selectExpr("string(id) AS key", "-id AS found")
    )


@pytest.mark.parametrize("room", BROADCAST_LIMITS)
@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_each_join_strategy_matches_plain_join(spark, docs, room, how):
    results_df = create_lookup_results(spark, range(0, 12_000, 37))
    expected_df = docs.join(results_df.toDF("text", "found"), "text", how)
    with settings(spark, {BROADCAST_BYTES_SETTING: BROADCAST_LIMITS[room]}):
        joined_df = attach_results(docs, col("text"), results_df, how)
    assert joined_df.columns == docs.columns + ["found"] * (how != "anti")
    assert_same_rows(
        joined_df, expected_df.select([f"`{name}`" for name in joined_df.columns])
    )


def test_bloom_filter_excludes_unmatched_rows_from_shuffle(spark, docs, monkeypatch):
    shuffled_counts = []

    def salted_join_spy(df, *args):
        shuffled_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(frames, "salted_join", salted_join_spy)
    with settings(
        spark, {BROADCAST_BYTES_SETTING: BROADCAST_LIMITS["their Bloom filter"]}
    ):
        joined_df = attach_results(
            docs, col("text"), create_lookup_results(spark, range(1, 9000, 30))
        )
    assert (joined_df.count(), joined_df.filter("found < 0").count()) == (9000, 300)
    assert 300 <= sum(shuffled_counts) < 600


def test_skewed_key_is_spread_across_partitions(spark, docs, tight_limits):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = attach_results(
            docs, col("text"), create_lookup_results(spark, range(9000))
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)
