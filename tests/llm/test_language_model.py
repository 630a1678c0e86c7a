"""Test the Elias-Fano trie and n-gram scores against sorted-array and dict-based references."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagstream.llm import parcels
from tagstream.llm.elias_fano import EliasFano
from tagstream.llm.language_model import NgramModel, score_texts, train_ngram_model
from tagstream.llm.ngram_trie import build_trie, lookup_ngrams
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    create_table_df,
    preserves_conflicting_columns,
    plain_words,
    generate_text,
    records,
    add_conflicting_columns,
)

DISCOUNTS = (0.85, 1.4, 2.0)


@pytest.mark.parametrize("count", [0, 1, 63, 5000])
@pytest.mark.parametrize("largest", [1, 1000, 2**50])
def test_elias_fano_lookups_match_sorted_array(count, largest):
    rng = np.random.default_rng(0)
    uniform_values = rng.integers(largest, size=count)
    clustered_values = rng.integers(300, size=count // 2)
    values = np.sort(np.concatenate([uniform_values, clustered_values]))
    encoded = EliasFano.encode(values)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()

    targets = np.concatenate([values, values + 1, rng.integers(3 * largest, size=500)])
    indices, is_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_trie_is_compact_and_probabilities_sum_to_one():
    paths = np.minimum(np.random.default_rng(0).zipf(1.3, (3, 100_000)), 40) - 1
    trie = build_trie(paths, np.ones(100_000), DISCOUNTS)
    probabilities, backoffs = (
        array.reshape(41, 41, 41)
        for array in lookup_ngrams(trie, np.indices((41,) * 3).reshape(3, -1))
    )
    seen = np.zeros((41, 41, 41), bool)
    seen[*paths] = True
    assert ((probabilities > 0) == seen).all()
    np.testing.assert_allclose(
        probabilities.sum(axis=2) + backoffs[:, :, 0], 1, atol=0.04
    )
    assert sum(array.nbytes for array in trie.values()) < 2.5 * seen.sum()


def reference_scores(train_texts: list, texts: list, order: int) -> list[tuple]:
    def extract_ngrams(text):
        tokens = [None] * (order - 1) + plain_words(text) + [None]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in train_texts for ngram in extract_ngrams(text)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    unigram_counts = counts_by_context[()]

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (unigram_counts[ngram[0]] + 1) / (
                unigram_counts.total() + len(unigram_counts) + 1
            )
        counts = counts_by_context[ngram[:-1]]
        discounts = {word: DISCOUNTS[min(counts[word], 3) - 1] for word in counts}
        smoothed_count = (
            counts[ngram[-1]]
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * compute_probability(ngram[1:])
        )
        return (
            smoothed_count / counts.total()
            if counts
            else compute_probability(ngram[1:])
        )

    return [
        (
            len(ngrams),
            sum(ngram[-1] in unigram_counts for ngram in ngrams),
            sum(math.log10(compute_probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(compute_probability(ngram)) for ngram in ngrams),
        )
        for ngrams in map(extract_ngrams, texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    phrases = [generate_text(rng, rng.randint(1, 4)) for _ in range(150)] + [
        "of THE"
    ] * 70
    return [" ".join(rng.choices(phrases, k=rng.randrange(9))) for _ in range(400)] + [
        None,
        "É é",
    ]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_within_quantization_error(
    spark, tmp_path, texts, order
):
    model = train_ngram_model(
        documents(spark, texts[:300]), str(tmp_path), order, shard_tokens=900
    )
    actual = records(score_texts(documents(spark, texts), model))
    for row, (n_tokens, n_known, base_score, score) in zip(
        actual, reference_scores(texts[:300], texts, order), strict=True
    ):
        assert (row["n_tokens"], row["n_known"]) == (n_tokens, n_known)
        assert row["base_score"] == pytest.approx(base_score)
        assert row["score"] == pytest.approx(score, abs=0.05 * n_tokens**0.5)
    assert sum(row["score"] - row["base_score"] for row in actual[300:]) > 100


def test_scores_are_independent_of_sharding_and_lookup_strategy(
    spark, tmp_path, texts, monkeypatch
):
    docs = add_conflicting_columns(documents(spark, texts))
    train_df = docs.filter("doc_id < 300")
    expected_df = score_texts(
        docs, train_ngram_model(train_df, str(tmp_path / "whole"))
    )
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    monkeypatch.setattr(parcels, "_GATHERED_ROWS", 20)
    train_ngram_model(train_df.repartition(9), str(tmp_path / "split"), shard_tokens=40)
    model = NgramModel.load(spark, str(tmp_path / "split"))
    assert_same_rows(score_texts(docs, model), expected_df)
    assert_same_rows(score_texts(docs, model, mapped_bytes=0), expected_df)


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "a " * 1_000_000),
        (None, "x" * 100_000),
    ]
    docs = add_conflicting_columns(create_table_df(spark, "documents", rows), "score")
    model = train_ngram_model(docs, str(tmp_path))
    actual = records(score_texts(docs, model))
    assert [row["n_known"] for row in actual] == [1, 1, 3, 3, 1_000_001, 2]
    assert model.vocabulary.tokens == 1_000_011
    assert actual[0]["score"] == actual[1]["score"] < 0
    assert actual[2] == actual[3]
    assert preserves_conflicting_columns(actual)
    with pytest.raises(FileExistsError):
        train_ngram_model(docs, str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    model = train_ngram_model(documents(spark, []), str(tmp_path))
    assert score_texts(documents(spark, []), model).count() == 0
    scored_df = score_texts(documents(spark, ["a b"]), model)
    assert_same_rows(scored_df.select("n_tokens", "n_known", "score"), [(3, 0, 0.0)])
