"""Test that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    when,
)

from tagstream.operators.aliases import connected_components
from tagstream.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fan_out,
    fits_broadcast,
    join_dimension,
)
from tagstream.operators.skew import find_hot_keys, with_running_totals
from tagstream.session import settings
from tagstream.sources.workspace import materialize
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def many_tasks(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and another third a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(9000).withColumn("key", key)


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, facts, tight_limits, many_tasks, how):
    rows = [(key, "x") for key in (None, 0, *range(300))]
    dimension_df = spark.createDataFrame(rows, "key long, label string")
    joined_df = join_dimension(facts, dimension_df, ["key"], how)
    assert_same_rows(joined_df, facts.join(dimension_df, "key", how))
    assert largest_partition_fraction(joined_df) < 0.25


def test_salting_distributes_duplicate_rows(spark, tight_limits, many_tasks):
    duplicates_df = spark.range(0, 9000, 1, 40).select((col("id") * 0).alias("key"))
    assert (
        largest_partition_fraction(
            join_dimension(duplicates_df, spark.range(5).toDF("key"), ["key"])
        )
        < 0.3
    )


def test_salting_is_deterministic_on_retry_despite_float_rounding(
    spark, tight_limits, many_tasks
):
    def get_partition_assignments(total: float):
        facts_df = spark.range(900).withColumns(
            {"key": col("id") * 0, "total": lit(total)}
        )
        joined_df = join_dimension(facts_df, spark.range(5).toDF("key"), ["key"])
        return joined_df.select("id", spark_partition_id())

    assert_same_rows(
        get_partition_assignments(0.1 + 0.2 + 0.3),
        get_partition_assignments(0.3 + 0.2 + 0.1),
    )


def test_fan_out_distributes_hot_key_across_partitions(spark, any_limits, many_tasks):
    history_df = spark.range(0, 200, 1, 1).selectExpr("id * 0 AS tag", "id AS at")
    subscribers_df = spark.range(100).select((col("id") * 0).alias("tag"), "id")
    joined_df = fan_out(history_df, subscribers_df, ["tag"], by="at")
    assert joined_df.distinct().count() == joined_df.count() == 20_000
    assert largest_partition_fraction(joined_df) < 0.25


def test_broadcast_threshold_uses_uncompressed_size(spark):
    compressible_df = materialize(
        spark.range(2000).select(repeat(lit("x"), 1000).alias("name"))
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: 1_000_000}):
        assert not fits_broadcast(compressible_df)
        assert fits_broadcast(compressible_df.distinct())


def test_hot_key_running_totals_match_window_function(facts, tight_limits):
    df = facts.dropna().withColumn("n", col("id") % 7)
    key_window = Window.partitionBy("key")
    expected_df = df.select(
        "*", F.sum("n").over(key_window.orderBy("id")), F.sum("n").over(key_window)
    )
    totals_df = with_running_totals(df, "key", "id", ["n"], find_hot_keys(df, ["key"]))
    assert_same_rows(
        totals_df.select("id", "key", "n", "n_so_far", "n_total"), expected_df
    )


def test_connected_components_handles_long_chains_and_stars(spark, any_limits):
    nodes = [str(i) for i in range(1500)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:900]
    star = nodes[900:1400]
    pairs = nodes[1400:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += zip(pairs[::2], pairs[1::2])
    labels_df = connected_components(
        spark.createDataFrame(edges, "node string, other string")
    )
    actual_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    expected_components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert_same_rows(
        actual_df, [(sorted(component),) for component in expected_components]
    )
