"""Test language identification on synthetic languages."""

import random

import pytest

from tagstream.llm.language_id import identify_languages, train_language_classifier
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    create_table_df,
    preserves_conflicting_columns,
    generate_text,
    records,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(session):
    rng = random.Random(0)
    doc_counts = {"north": 400, "south": 60, "east": 30}
    rows = [
        (None, generate_text(rng, 40, language), language)
        for language in doc_counts
        for _ in range(doc_counts[language])
    ]
    rows += [
        (1, None, "north"),
        (2, "12 34", "digits"),
        (3, "no language", None),
        *[rows[0]] * 300,
    ]
    return train_language_classifier(
        create_table_df(session, "documents", rows), max_examples=240
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    expected = [*SYLLABLES] * 30
    texts = [generate_text(rng, 12, language).upper() for language in expected]
    actual = records(identify_languages(documents(spark, texts), model))
    assert model.languages == sorted(SYLLABLES)
    assert [row["lang_pred"] for row in actual] == expected
    assert not any(row["rejected"] for row in actual)


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = (
        f"{generate_text(rng, 20_000, 'north')} {generate_text(rng, 200_000, 'east')}"
    )
    assert (
        records(identify_languages(documents(spark, [text]), model))[0]["lang_pred"]
        == "east"
    )


def test_rejects_unknown_languages_and_scores_short_texts_lower(spark, model):
    texts = [
        "καλημέρα σε όλους τους φίλους",
        "今天天气很好我们去公园",
        "ma",
        "ma " * 50,
    ]
    greek, chinese, short, long = records(
        identify_languages(documents(spark, texts), model)
    )
    assert greek["rejected"] and chinese["rejected"]
    assert greek["lang_pred"] in SYLLABLES
    assert short["score"] < long["score"] <= 1


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? ́"),
        (4, "mali pe"),
        (4, "mali pe"),
        (None, "mali pe"),
    ]
    actual = records(
        identify_languages(
            add_conflicting_columns(create_table_df(spark, "documents", rows), "score"),
            model,
        )
    )
    predictions = [(row["lang_pred"], row["score"], row["rejected"]) for row in actual]
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert predictions[3:] == [("south", predictions[3][1], False)] * 3
    assert preserves_conflicting_columns(actual)


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = train_language_classifier(documents(spark, []))
    assert (
        records(identify_languages(documents(spark, ["word"]), empty_model))[0][
            "lang_pred"
        ]
        == "und"
    )
