"""Test reports on the sample corpus against reference SQL or held-out documents."""

import re
from html import unescape
from zlib import crc32

import pytest

from tagstream.llm import plans, plans_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import plain_words, run_sql
from tests.plans import executed_plans

PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


def join_with_table(result_df, query: str, data_dir: str):
    """Join `result_df` to the query output on its first column, asserting a one-to-one match."""
    table_pdf = run_sql(query, data_dir).to_pandas()
    joined_pdf = result_df.toPandas().merge(
        table_pdf, on=result_df.columns[0], how="outer", validate="1:1"
    )
    assert len(joined_pdf) == len(table_pdf)
    return joined_pdf


@pytest.mark.parametrize("plan", [plans.near_duplicate_groups, plans.archived_pages])
def test_report_matches_reference_sql(spark, medium_plant, plan):
    expected = run_sql(getattr(plans_sql, plan.__name__.upper()), medium_plant)
    result_df = plan(spark, medium_plant)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_benchmark_contamination(spark, medium_plant):
    with executed_plans() as query_plans:
        actual = plans.benchmark_contamination(spark, medium_plant).toArrow()
    assert not any(map(PYTHON_OPERATOR_PATTERN.search, query_plans))
    assert any(actual["contaminated"].to_pylist())
    assert_same_rows(actual, run_sql(plans_sql.BENCHMARK_CONTAMINATION, medium_plant))


def test_document_languages(spark, medium_plant):
    report = join_with_table(
        plans.document_languages(spark, medium_plant), "FROM documents", medium_plant
    )
    assert list(report.held_out) == [
        crc32(b"%d" % doc_id) % 3 == 1 for doc_id in report.doc_id
    ]
    assert (report.lang_pred == report.lang)[report.held_out].mean() > 0.98
    assert report.rejected.mean() < 0.01


def test_toxicity_scores(spark, medium_plant):
    labels_query = "SELECT doc_id, toxic FROM documents LEFT JOIN labels USING (doc_id)"
    report = join_with_table(
        plans.toxicity_scores(spark, medium_plant), labels_query, medium_plant
    )
    positive_rates = report[report.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6


def test_document_licenses(spark, medium_plant):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "General Public": "GPL",
    }
    license_by_phrase |= {"CC BY-NC": "CC-BY-NC", "rights reserved": "proprietary"}
    with executed_plans() as query_plans:
        result_df = plans.document_licenses(spark, medium_plant)
    assert not any(map(PYTHON_OPERATOR_PATTERN.search, query_plans))
    report = join_with_table(result_df, "FROM documents", medium_plant)
    expected = [
        ",".join(
            sorted(
                license_by_phrase[phrase]
                for phrase in license_by_phrase
                if phrase in text
            )
        )
        for text in report.text
    ]
    assert list(report.licenses) == expected


def test_source_mix(spark, medium_plant):
    with executed_plans() as query_plans:
        result_df = plans.source_mix(spark, medium_plant)
    assert not any(map(PYTHON_OPERATOR_PATTERN.search, query_plans))
    report = join_with_table(
        result_df, "SELECT doc_id, text FROM documents", medium_plant
    )
    assert list(report["size"]) == [len(plain_words(text)) for text in report.text]
    source_stats = report.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(report["size"].sum())
    assert (abs(source_stats.taken - source_stats.target) < source_stats["size"]).all()


def test_page_main_texts(spark, medium_plant):
    report = join_with_table(
        plans.page_main_texts(spark, medium_plant), "FROM pages", medium_plant
    )
    articles = (
        re.search("<article>(.*)</article>", html, re.DOTALL)[1] for html in report.html
    )
    assert list(report.text) == [
        " ".join(unescape(re.sub("<.*?>", " ", article)).split())
        for article in articles
    ]


def test_language_model_scores(spark, medium_plant):
    report = join_with_table(
        plans.language_model_scores(spark, medium_plant), "FROM documents", medium_plant
    )
    assert list(report.n_tokens) == [len(plain_words(text)) + 1 for text in report.text]
    assert set(report.train_tokens) == {report.n_tokens[~report.held_out].sum()}
    assert (report.score > report.base_score)[report.held_out].mean() > 0.9
