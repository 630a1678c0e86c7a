"""Test benchmark decontamination against a brute-force, word-by-word search."""

import random

from tagstream.llm.decontamination import (
    drop_leaking_documents,
    find_leaks,
    mark_leaks,
    remove_leaked_spans,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    create_table_df,
    preserves_conflicting_columns,
    plain_words,
    records,
    add_conflicting_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination(
    text: str, items: list[str], window_words: int
) -> tuple[int, list[int]]:
    words = plain_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(plain_words(item, WORD_PATTERN) for item in items):
        size = min(window_words, len(item))
        windows = [item[start : start + size] for start in range(len(item) - size + 1)]
        for start in range(len(words)):
            if size and words[start : start + size] in windows:
                hit_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    return len(hit_positions), sorted(matched_ids)


def test_hits_match_reference_regardless_of_benchmark_partitioning(spark, any_limits):
    rng = random.Random(0)

    def random_text(num_words: int) -> str:
        tokens = rng.choices(["a", "A", "b", "7", "é", "É", "ü—x"], k=num_words)
        return "".join(
            token + rng.choice([" ", ", ", "\n", "_", "-"]) for token in tokens
        )

    items = [random_text(size) for size in (0, 2, 3, 4, 9, 30)]
    texts = [random_text(n % 60) for n in range(200)]
    docs = documents(spark, texts)
    leaks_df = find_leaks(
        docs,
        create_table_df(spark, "benchmark", enumerate(items)),
        4,
        broadcast_windows=20,
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        mark_leaks(docs, leaks_df).select("doc_id", "n_hit", "item_ids"), expected
    )


def test_span_and_document_removal_handle_edge_case_rows(spark):
    items = [
        (1, "one two three four"),
        (1, "one two three four"),
        (None, "stop"),
        (2, None),
        (3, "?"),
    ]
    contaminated_text = '"Intro: ONE, two three four! Middle\nstop. Two three four"'
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "one two, four"),
        (2, None),
        (3, ""),
        (None, "Stop"),
    ]
    docs = add_conflicting_columns(
        create_table_df(spark, "documents", rows), "spans", "pieces"
    )
    leaks_df = find_leaks(
        docs,
        add_conflicting_columns(create_table_df(spark, "benchmark", items)),
        window_words=3,
    )

    expected_leak = (8, [(1, 5), (6, 10)], [1])
    expected = [
        (1, *expected_leak),
        (1, *expected_leak),
        (None, 1, [(0, 1)], []),
        *((n, 0, [], []) for n in (1, 2, 3)),
    ]
    assert_same_rows(
        mark_leaks(docs, leaks_df).select("doc_id", "n_hit", "spans", "item_ids"),
        expected,
    )
    assert_same_rows(
        drop_leaking_documents(docs, leaks_df).select("doc_id", "text"), rows[2:5]
    )
    cleaned_df = remove_leaked_spans(docs, leaks_df)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [*[(1, '"Intro: Middle\n')] * 2, *rows[2:5], (None, "")],
    )
    assert cleaned_df.columns == docs.columns
    assert preserves_conflicting_columns(records(cleaned_df))


def test_long_contaminated_text_yields_single_span(spark):
    item = "a b c d e f g h i j k l"
    docs = documents(spark, [f"{item} " * 25_000 + "end"]).repartition(1)
    leaks_df = find_leaks(docs, create_table_df(spark, "benchmark", [(1, item)]))
    assert_same_rows(leaks_df.select("n_hit", "spans"), [(300_000, [(0, 300_000)])])


def test_handles_empty_input(spark):
    docs = documents(spark, ["a b"])
    benchmark_df = create_table_df(spark, "benchmark", [(1, "a b")])
    assert (
        drop_leaking_documents(docs, find_leaks(docs, benchmark_df.limit(0))).count()
        == 1
    )
    assert (
        mark_leaks(docs.limit(0), find_leaks(docs.limit(0), benchmark_df)).count() == 0
    )
