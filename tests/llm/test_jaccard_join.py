"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from tagstream.llm import jaccard_join
from tagstream.llm.jaccard_join import drop_near_duplicates, similar_documents
from tagstream.llm.voronoi import JoinRules, join_region
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    create_table_df,
    preserves_conflicting_columns,
    plain_words,
    generate_text,
    records,
    generate_near_duplicates,
    add_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = plain_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_join(sets: list[set], threshold_percent: int) -> list[tuple]:
    component_ids, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(zip(range(len(sets)), map(len, sets), component_ids, link_counts))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", generate_text(rng, 1)])
    return " ".join(words)


def generate_near_duplicate_corpus() -> list[str | None]:
    """Generate duplicates, borderline variants, sliding windows, boilerplate and short texts."""
    rng = random.Random(0)
    base_text = generate_text(rng, 90)
    footer = generate_text(rng, 60)
    words = generate_text(rng, 400).split()
    texts = [base_text] * 40 + [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(70)
    ]
    texts += [" ".join(words[start : start + 70]) for start in range(0, 240, 2)]
    texts += [f"{generate_text(rng, rng.randrange(14))} {footer}" for _ in range(60)]
    texts += [generate_text(rng, 50) for _ in range(30)]
    texts += [
        None,
        "",
        " \t\n",
        "a",
        "A",
        "a b",
        "a  b\n",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize("percent", [50, 85, 95])
def test_join_region_finds_each_link_once(percent, count_links):
    rng = random.Random(percent)
    starts = (rng.randrange(300) for _ in range(300))
    sets = [*{frozenset(range(start, start + rng.randint(36, 40))) for start in starts}]
    members = [
        {
            "node": node,
            "copies": 1,
            "draw": rng.random(),
            "mask": 0,
            "shingles": list(items),
        }
        for node, items in enumerate(sets)
    ]
    earlier = pa.array([[]] * len(sets), pa.list_(pa.int64()))
    region = pa.Table.from_pylist(members).append_column("earlier", earlier)
    actual = join_region(region, JoinRules(Fraction(percent, 100), count_links))
    expected = [
        (node, component_id, link_count)
        for node, _, component_id, link_count in reference_jaccard_join(sets, percent)
        if link_count
    ]
    if count_links:
        assert_same_rows(actual, expected)
    assert_same_rows(actual.drop_columns("links"), [row[:2] for row in expected])


def test_links_and_components_match_reference(spark):
    texts = generate_near_duplicate_corpus()
    result_df = similar_documents(
        documents(spark, texts), shingle_words=4, threshold=0.85
    )
    assert_same_rows(
        result_df, reference_jaccard_join([shingles(text, 4) for text in texts], 85)
    )


def test_oversized_regions_are_tiled_and_match_reference(spark, tight_limits):
    texts = generate_near_duplicate_corpus()
    with patch.object(jaccard_join, "_tiles", wraps=jaccard_join._tiles) as tiles_spy:
        result_df = similar_documents(documents(spark, texts), sets_per_task=16)
    assert tiles_spy.called
    assert_same_rows(
        result_df, reference_jaccard_join([shingles(text, 5) for text in texts], 80)
    )


def test_equidistant_variants_exceeding_task_limit_keep_all_links(spark):
    texts = generate_near_duplicates(random.Random(2), 600, 60)
    result_df = similar_documents(documents(spark, texts))
    assert_same_rows(
        result_df, reference_jaccard_join([shingles(text, 5) for text in texts], 80)
    )


def test_deduplication_keeps_one_document_per_component(spark):
    texts = generate_near_duplicate_corpus()
    expected_ids = {
        (component_id,)
        for _, _, component_id, _ in reference_jaccard_join(
            [shingles(text, 5) for text in texts], 80
        )
    }
    deduplicated_df = drop_near_duplicates(documents(spark, texts), sets_per_task=16)
    assert_same_rows(deduplicated_df.select("doc_id"), expected_ids)


def test_handles_edge_case_rows(spark):
    words = generate_text(random.Random(1), 200_000).split()
    long_text = " ".join(words)
    truncated_text = " ".join(words[5000:])
    at_threshold, base_text, below_threshold = (
        " ".join(map(str, range(size + 4))) for size in (16, 20, 26)
    )
    rows = [
        (1, long_text),
        (2, truncated_text),
        (3, at_threshold),
        (4, base_text),
        (5, below_threshold),
        (6, None),
        (6, None),
    ]
    rows += [(7, "twice"), (7, "twice"), (7, "other"), (None, "twice"), (None, "alone")]
    docs = add_conflicting_columns(create_table_df(spark, "documents", rows))
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 1),
        (4, 3, 1),
        (5, 5, 0),
        (6, 6, 0),
        (6, 6, 0),
    ]
    expected += [(7, 7, 2), (7, 7, 2), (7, 7, 0), (None, 7, 2), (None, None, 0)]
    assert_same_rows(similar_documents(docs).drop("n_shingles"), expected)

    deduplicated_rows = records(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated_rows] == [1, 3, 5, 6, 6, 7, 7, None]
    assert preserves_conflicting_columns(deduplicated_rows)


def test_handles_empty_input(spark):
    assert similar_documents(documents(spark, [])).count() == 0
