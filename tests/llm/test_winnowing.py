"""Tests for winnowing: agreement with a reference implementation and match guarantees."""

import random

import numpy as np
from pyspark.sql.functions import col

from tagstream.llm.arrays import mix
from tagstream.llm.winnowing import (
    _BASE,
    fingerprint_digest,
    fingerprint,
    fingerprint_similarity,
    shared_positions,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    create_table_df,
    preserves_conflicting_columns,
    generate_text,
    records,
    add_conflicting_columns,
)


def reference_winnow(text: str, k: int, window: int) -> tuple[list[int], list[int]]:
    indexed_chars = [
        (i, char) for i, char in enumerate(text.lower()) if not char.isspace()
    ]
    kgrams = [
        indexed_chars[i : i + k]
        for i in range(max(len(indexed_chars) - k + 1, bool(indexed_chars)))
    ]
    raw_hashes = [
        sum((ord(c) + 1) * _BASE**n for n, (_, c) in enumerate(kgram)) % 2**64
        for kgram in kgrams
    ]
    hashes = mix(np.array(raw_hashes, np.uint64))
    windows = [
        range(len(kgrams))[i : i + window]
        for i in range(max(len(kgrams) - window + 1, bool(kgrams)))
    ]
    min_indices = sorted(
        {min(reversed(indices), key=hashes.__getitem__) for indices in windows}
    )
    return hashes[min_indices].view(np.int64).tolist(), [
        indexed_chars[i][0] for i in min_indices
    ]


def test_selects_rightmost_minimum_per_window(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aAb \n é😀", k=size)) for size in range(300)] + [
        "a" * 20
    ]
    result_df = documents(spark, texts).select(
        "doc_id", fingerprint("text", k=3, window=6)
    )
    assert_same_rows(
        result_df,
        [(doc_id, reference_winnow(text, 3, 6)) for doc_id, text in enumerate(texts)],
    )


def test_detects_all_long_matches_and_no_short_matches(spark):
    rng = random.Random(1)
    rows = []
    for size in [19, 40] * 100:
        shared_text = "".join(rng.choices("0123456789", k=size))
        surrounding_texts = [
            [generate_text(rng, rng.randint(1, 30), name) for _ in "ab"]
            for name in ("south", "east")
        ]
        rows.append((size, *(shared_text.join(parts) for parts in surrounding_texts)))
    pairs_df = spark.createDataFrame(rows, "size int, a string, b string")
    matches = shared_positions(fingerprint("a"), fingerprint("b")).alias("matches")
    for row in records(pairs_df.select("*", matches)):
        assert bool(row["matches"]) == (row["size"] == 40)
        for match in row["matches"]:
            assert row["a"][match["left"] :][:20] == row["b"][match["right"] :][:20]


def test_fingerprints_handle_edge_case_rows(spark):
    rng = random.Random(2)
    prefix, left_suffix, right_suffix = (generate_text(rng, 100_000) for _ in range(3))
    rows = [
        (1, None, ""),
        (2, " \n", "a"),
        (3, "A b", "ab"),
        (3, "A b", "ab"),
        (None, prefix + left_suffix, prefix + right_suffix),
    ]
    docs_df = add_conflicting_columns(create_table_df(spark, "documents", rows))
    left = fingerprint("text")
    right = fingerprint(col("lang"))
    compared_df = docs_df.withColumns(
        {
            "near": fingerprint_similarity(left, right),
            "equal": fingerprint_digest(left) == fingerprint_digest(right),
        }
    )
    results = records(compared_df)
    assert [round(row["near"], 2) for row in results] == [1, 0, 1, 1, 0.33]
    assert [row["equal"] for row in results] == [True, False, True, True, False]
    assert preserves_conflicting_columns(results)
    assert records(documents(spark, []).select("doc_id", left)) == []
