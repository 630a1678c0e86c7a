"""Test license detection on synthetic notices that are not in the training data."""

import random

import pytest

from tagstream.llm import licenses
from tagstream.llm.license_texts import get_templates
from tagstream.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    documents,
    create_table_df,
    preserves_conflicting_columns,
    generate_text,
    records,
    add_conflicting_columns,
)

LICENSE_NOTICES = {
    "Copyright 2021 Example Ltd. This project is released under the MIT license.": "MIT",
    "The code here is LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (see the file).": "Apache",
    " * Frobnicate is free software; you can redistribute it and/or modify\n"
    " * it under the terms of the GNU General Public License as published by\n"
    " * the Free Software Foundation; either version 2 of the License.": "GPL",
    "Our library is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Redistribution and use in source and binary forms are permitted provided that the"
    " following conditions are met.": "BSD",
    "Photo by A. Person, licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "All articles are available under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "This dataset is licensed under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "© 2019 Example Press. All Rights Reserved.": "proprietary",
    "He lost his license after the race, and the team was released from the contract.": "unknown",
    "The general public has rights under the new version of the law.": "unknown",
    "Researchers at MIT released a report.": "unknown",
    "Licensed under the Frobnitz Community License.": "unknown",
}


@pytest.fixture(scope="module")
def model(session):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 9)} of the {generate_text(rng, 9)}." for _ in range(300)
    ]
    return train_license_model(
        documents(session, [*texts, *["All rights reserved."] * 150, None])
    )


def test_identifies_license_family_of_unseen_notices(spark, model):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 50)}.\n{notice}\n\n{generate_text(rng, 50)}"
        for notice in LICENSE_NOTICES
    ]
    actual = records(scan_licenses(documents(spark, texts), model))
    assert (
        dict(zip(LICENSE_NOTICES, (row["license"] for row in actual)))
        == LICENSE_NOTICES
    )
    assert {finding["paragraph"] for row in actual for finding in row["findings"]} == {
        1
    }


def test_each_template_matches_itself_exactly(spark, model):
    families, texts = zip(*get_templates())
    actual = records(scan_licenses(documents(spark, texts), model))
    assert tuple(row["license"] for row in actual) == families
    assert {row["findings"][0]["similarity"] for row in actual} == {1.0}


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    words = get_templates()[0][1].split()
    (row,) = records(
        scan_licenses(documents(spark, [" ".join(words[:20] + words[:19:-1])]), model)
    )
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("MIT", False)]
    assert row["license"] == "unknown"


def test_paragraph_prefilter_preserves_all_findings(spark, model, monkeypatch):
    rng = random.Random(3)
    tokenized_texts = [
        text.split()
        for text in (*LICENSE_NOTICES, *(text for _, text in get_templates()))
    ]
    partial_texts = [
        " ".join(word for word in words if rng.random() < sample_rate)
        for words in tokenized_texts
        for sample_rate in (0.2, 0.4, 0.6, 0.8)
    ]
    docs = documents(spark, partial_texts)
    actual = records(scan_licenses(docs, model, min_probability=0))
    assert 0 < sum(bool(row["findings"]) for row in actual) < len(partial_texts)

    def select_all_paragraphs(paragraphs_df, _):
        return paragraphs_df.select("key", "paragraph", licenses._tokenize("text"))

    monkeypatch.setattr(licenses, "_contenders", select_all_paragraphs)
    assert actual == records(scan_licenses(docs, model, min_probability=0))


def test_handles_edge_case_rows(spark, model):
    mit_notice = "Released under the MIT License."
    proprietary_notice = "All rights reserved."
    lines = [
        f"{generate_text(random.Random(2), 200_000)}.",
        *["Filler."] * 5000,
        proprietary_notice,
        mit_notice,
        mit_notice,
    ]
    long_text = "\n".join(lines)
    rows = [
        (1, None),
        (2, ""),
        (3, mit_notice),
        (3, mit_notice),
        (4, long_text),
        (None, proprietary_notice),
    ]
    actual = records(
        scan_licenses(
            add_conflicting_columns(
                create_table_df(spark, "documents", rows), "license"
            ),
            model,
        )
    )
    assert [row["licenses"] for row in actual] == [
        [],
        [],
        ["MIT"],
        ["MIT"],
        ["MIT", "proprietary"],
        ["proprietary"],
    ]
    assert [row["license"] for row in actual[:4]] == [
        "unknown",
        "unknown",
        "MIT",
        "MIT",
    ]
    assert [finding["paragraph"] for finding in actual[4]["findings"]] == [
        5001,
        5002,
        5003,
    ]
    assert actual[2] == actual[3]
    assert preserves_conflicting_columns(actual)


def test_handles_empty_input(spark):
    model = train_license_model(documents(spark, []))
    assert scan_licenses(documents(spark, []), model).count() == 0
    assert (
        records(
            scan_licenses(documents(spark, ["Licensed under the MIT License."]), model)
        )[0]["license"]
        == "MIT"
    )
