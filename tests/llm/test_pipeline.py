"""Test the pipeline end to end on a synthetic corpus with a known case for each stage."""

import random

import pytest

import corpus_pipeline
from tagstream.llm.corpus import Corpus
from tagstream.llm.frames import materialize_and_free_shuffle
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    insert_insults,
    preserves_conflicting_columns,
    generate_text,
    records,
    generate_near_duplicates,
    add_conflicting_columns,
    write_corpus,
)

CLEAN_IDS = range(300)
TOXIC_IDS = range(300, 380)
DROPPED_IDS_BY_STAGE = {
    "language_id": {400, 401, 402, 403},
    "toxicity": set(TOXIC_IDS),
    "near_duplicates": {410, 411},
    "decontamination": {420},
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), k=380)
    texts = [generate_text(rng, 80, language) for language in languages]
    texts[300:] = [insert_insults(rng, text) for text in texts[300:]]
    question = generate_text(rng, 25)
    rows = [
        (doc_id, texts[doc_id], languages[doc_id], f"source {doc_id % 4}")
        for doc_id in range(380)
    ]
    rows += [
        (400, None),
        (401, ""),
        (402, "12 34"),
        (403, "καλημέρα σε όλους τους φίλους"),
    ]
    rows += [
        (410, texts[1]),
        (411, f"{texts[2]} ma"),
        rows[3],
        (None, generate_text(rng, 50_000)),
    ]
    rows += [(420, f"{generate_text(rng, 40)}: {question}? {generate_text(rng, 40)}")]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=[
            (doc_id, int(doc_id in TOXIC_IDS)) for doc_id in range(380) if doc_id % 4
        ]
        + [(0, None), (None, 1)],
        benchmark=[(1, question), (2, None)],
    )


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs = add_conflicting_columns(
        Corpus(spark, corpus_dir).documents, "doc", "score", "rejected"
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_rows, filtered_df = records(docs), materialize_and_free_shuffle(
            stage(spark, docs, corpus_dir)
        )
        output_rows = records(filtered_df)
        assert filtered_df.columns == docs.columns
        assert {row["doc_id"] for row in input_rows} - {
            row["doc_id"] for row in output_rows
        } == DROPPED_IDS_BY_STAGE[name]
        assert all(row in input_rows for row in output_rows)
        docs = filtered_df
    assert [row["doc_id"] for row in output_rows] == [*CLEAN_IDS, None]
    mixed_rows = records(mix_stage(spark, docs, corpus_dir))
    assert mixed_rows and preserves_conflicting_columns(mixed_rows)


def test_deduplicates_group_exceeding_task_limit(spark, corpus_dir):
    docs = documents(spark, generate_near_duplicates(random.Random(1), 2000, 200))
    deduplicated_df = corpus_pipeline.keep_one_per_group(spark, docs, corpus_dir)
    assert [row["doc_id"] for row in records(deduplicated_df)] == [0]


def test_run_produces_mix_of_deduplicated_documents(spark, small_plant):
    mixed_pdf = corpus_pipeline.run(spark, small_plant).toPandas()
    assert mixed_pdf.position.is_unique
    assert mixed_pdf.text.nunique() == mixed_pdf.doc_id.nunique() > 100
    assert mixed_pdf.doc_id.value_counts().max() in (2, 3)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
