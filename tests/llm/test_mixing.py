"""Test source mixing: per-source targets, proportional interleaving and document selection."""

import random
from collections import Counter

import pytest

from tagstream.llm.corpus import round_robin_weights
from tagstream.llm.mixing import plan_mix
from tagstream.session import settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    create_table_df,
    preserves_conflicting_columns,
    records,
    add_conflicting_columns,
)
from tests.plant import LOW_THRESHOLD_SETTINGS

MAX_DOC_LENGTH = 20


def create_weights_df(spark, **weights):
    return spark.createDataFrame(weights.items(), "source string, weight double")


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    sources = ["web"] * 600 + ["books"] * 200 + ["rare"] * 10 + ["spam"] * 50
    rows = [
        (doc_id, "w " * rng.randint(1, MAX_DOC_LENGTH), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return create_table_df(spark, "documents", rows)


def test_mix_maintains_target_proportions_throughout(spark, docs):
    mix = plan_mix(
        docs, create_weights_df(spark, web=1.0, books=1.5, rare=2.0), budget=7000
    )
    source_sizes, targets = Counter(), {}
    for row in records(mix.report()):
        source_sizes[row["source"]] += row["size"]
        targets[row["source"]] = row["target"]
        assert row["taken"] in [row["size"] * repeats for repeats in range(4)]
    remaining_budget = 7000 - 3 * source_sizes["rare"]
    expected = {
        "rare": 3 * source_sizes["rare"],
        "web": 0.4 * remaining_budget,
        "books": 0.6 * remaining_budget,
        "spam": 0,
    }
    assert targets == pytest.approx(expected)

    sampled_tokens, progress_ratios = Counter(), []
    for row in mix.apply(docs).collect():
        assert row.position == sampled_tokens.total()
        assert row.epoch == sampled_tokens[row.source] // source_sizes[row.source]
        sampled_tokens[row.source] += len(row.text.split())
        progress_ratios.append(sampled_tokens[row.source] / targets[row.source])
    assert progress_ratios == sorted(progress_ratios)
    assert 7000 - MAX_DOC_LENGTH < sampled_tokens.total() <= 7000
    assert all(
        abs(sampled_tokens[source] - targets[source]) < MAX_DOC_LENGTH
        for source in targets
    )
    assert dict(collect_rows(mix.report().groupBy("source").sum("taken"))) == {
        **sampled_tokens,
        "spam": 0,
    }


def test_order_depends_only_on_seed(spark, docs):
    def get_mix_order(df, seed):
        mix = plan_mix(df, create_weights_df(spark, web=1.0, books=1.0), seed=seed)
        return collect_rows(mix.apply(df).select("doc_id"))

    baseline_order = get_mix_order(docs, 0)
    with settings(spark, LOW_THRESHOLD_SETTINGS | {"spark.sql.shuffle.partitions": 13}):
        assert get_mix_order(docs.repartition(7), 0) == baseline_order
    assert get_mix_order(docs, 1) != baseline_order


def test_handles_edge_case_rows(spark):
    rows = [(1, None, None, "B"), (2, " ", None, "B"), (3, "x " * 100_000, None, "a")]
    rows += [
        (4, "x y", None, "é"),
        (4, "x y", None, "é"),
        (None, "x\ty\nz", None, None),
    ]
    docs = add_conflicting_columns(create_table_df(spark, "documents", rows), "epoch")
    weights_df = round_robin_weights(docs)
    assert_same_rows(weights_df, [("B", 1), ("a", 2), ("é", 3), (None, 1)])

    mix = plan_mix(docs, weights_df, budget=100_021)
    expected = [
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
        (3, 100_000, 100_000, 100_000.0, 100_000),
    ]
    expected += [(4, 2, 4, 12.0, 6), (4, 2, 4, 12.0, 6), (None, 3, 3, 9.0, 9)]
    assert_same_rows(mix.report().drop("source"), expected)
    mixed_rows = records(mix.apply(docs))
    assert Counter(row["doc_id"] for row in mixed_rows) == {3: 1, 4: 6, None: 3}
    assert preserves_conflicting_columns(mixed_rows)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    mix = plan_mix(empty_df, round_robin_weights(empty_df))
    assert mix.report().count() == mix.apply(empty_df).count() == 0
