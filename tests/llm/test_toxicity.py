"""Tests for the block-max index (against brute force) and toxicity scoring on synthetic insults."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tagstream.llm.block_max import BlockMaxIndex, SparseRows
from tagstream.llm.toxicity import (
    sample_labelled_examples,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    INSULTS,
    documents,
    create_table_df,
    insert_insults,
    preserves_conflicting_columns,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        np.nonzero(matrix)[1], matrix[matrix > 0], (matrix > 0).sum(axis=1)
    )


@pytest.mark.parametrize("k", [1, 10, 5000])
@pytest.mark.parametrize("levels", [2, 1000], ids=["many ties", "few ties"])
def test_index_top_k_matches_brute_force(k, levels):
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((3060, 50)) < 0.5 / np.arange(1, 51)
    matrix = nonzero_mask * rng.integers(1, levels + 1, nonzero_mask.shape) / 1024
    rows, queries = matrix[:3000], matrix[3000:]
    results = BlockMaxIndex(to_sparse_rows(rows), 50).search_all(
        to_sparse_rows(queries), k
    )
    for query_index, scores in enumerate(queries @ rows.T):
        top_k = np.argsort(-scores, kind="stable")[: min(k, np.count_nonzero(scores))]
        result = results.take(np.array([query_index]))
        assert result.terms.tolist() == top_k.tolist()
        np.testing.assert_allclose(result.weights, scores[top_k], atol=1e-11)


def generate_mixed_toxicity_texts(rng: random.Random, count: int) -> list[str]:
    texts = [generate_text(rng, rng.randint(30, 150)) for _ in range(count)]
    return [
        text if i % 5 else insert_insults(rng, text) for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(session):
    docs_df = documents(
        session, [*generate_mixed_toxicity_texts(random.Random(0), 500), None, ""]
    )
    toxic_label = when(col("doc_id") % 50 != 7, (col("doc_id") % 5 == 0).cast("int"))
    examples_df = add_conflicting_columns(docs_df.union(docs_df.limit(20))).withColumn(
        "toxic", toxic_label
    )
    return train_toxicity_model(examples_df, docs_df, max_examples=400)


def test_classifies_unseen_texts_with_evidence(spark, model):
    results = records(
        score_toxicity(
            documents(spark, generate_mixed_toxicity_texts(random.Random(1), 200)),
            model,
        )
    )
    assert len(model.labels) <= 400
    assert [row["predicted"] for row in results] == [1, 0, 0, 0, 0] * 40
    assert sum(row["score"] for row in results) == pytest.approx(40, abs=2)
    for row in results[::5]:
        assert set(row["terms"]) & set(INSULTS)
        assert [
            (neighbour["example_id"] % 5, neighbour["toxic"])
            for neighbour in row["evidence"]
        ] == [(0, 1)] * 3


def test_scoring_does_not_truncate_long_texts(spark, model):
    text = generate_text(random.Random(2), 300_000)
    clean, abusive = records(
        score_toxicity(documents(spark, [text, f"{text} Oaf! DIMWIT."]), model)
    )
    assert {"oaf", "dimwit"} <= set(abusive["terms"]) - set(clean["terms"])
    assert abusive["score"] > clean["score"]


def test_samples_labels_before_joining_texts(spark, tight_limits):
    docs_df = documents(spark, map(str, range(1000)))
    labels_df = create_table_df(
        spark, "labels", [(doc_id, doc_id % 2) for doc_id in range(20_000)]
    )
    examples_df = sample_labelled_examples(docs_df, labels_df, max_examples=200)
    results = records(examples_df)
    assert 160 < len(results) <= 200
    assert all(row["toxic"] == int(row["text"]) % 2 for row in results)
    assert "BroadcastHashJoin" in get_physical_plan(examples_df)
    assert_same_rows(
        sample_labelled_examples(docs_df, labels_df.repartition(7), max_examples=200),
        examples_df,
    )


def test_sampling_handles_edge_case_labels(spark):
    docs_df = create_table_df(
        spark, "documents", [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")]
    )
    labels_df = create_table_df(
        spark, "labels", [(1, 0), (1, 0), (1, 1), (2, 1), (3, None), (None, 1), (9, 1)]
    )
    examples_df = sample_labelled_examples(
        add_conflicting_columns(docs_df, "toxic"),
        add_conflicting_columns(labels_df, "text"),
    )
    assert_same_rows(examples_df, [(1, "a", 0), (1, "a", 1), (2, "b", 1), (2, "c", 1)])
    assert (
        sample_labelled_examples(docs_df, create_table_df(spark, "labels", [])).count()
        == 0
    )


def test_scoring_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "you oaf"), (3, "you oaf"), (None, "you oaf")]
    results = records(
        score_toxicity(
            add_conflicting_columns(create_table_df(spark, "documents", rows), "terms"),
            model,
        )
    )
    assert [row["predicted"] for row in results] == [0, 0, 1, 1, 1]
    assert 0 < results[0]["score"] == results[1]["score"] < 0.05
    assert results[0]["evidence"] == []
    assert preserves_conflicting_columns(results)


def test_empty_tables(spark, model):
    empty_df = documents(spark, [])
    assert score_toxicity(empty_df, model).count() == 0
    empty_model = train_toxicity_model(empty_df.withColumn("toxic", lit(1)), empty_df)
    assert (
        records(score_toxicity(documents(spark, ["you oaf"]), empty_model))[0]["score"]
        == 0.5
    )
