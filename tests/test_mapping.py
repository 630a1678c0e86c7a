"""Tests for tag mapping history, recovery of unmapped readings and missing input diagnosis."""

from datetime import UTC

import pytest

from tagstream.operators.averages import diagnose_missing_inputs
from tagstream.operators.mapping import build_mapping_history, recover_unmapped
from tagstream.schemas import TABLE_SCHEMAS
from tests.compare import assert_same_rows
from tests.plant import NOON, create_archive_df, minutes, row


def at(minute: float):
    return (NOON + minutes(minute)).replace(tzinfo=UTC)


@pytest.fixture
def table(spark):
    return lambda name, *rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def test_tag_id_has_one_version_per_batch_and_none_while_deleted(table):
    mapping_df = table("tag_mapping", ("1", "a"), ("1", "b"), ("2", "c"))
    edits_df = table(
        "mapping_edits",
        (9, "1", "overruled within the batch", at(0.2)),
        (2, "1", "d", at(1)),
        (1, "1", "overruled by the greater id", at(1)),
        (3, "1", None, at(5)),
        (4, "1", "e", at(7.5)),
    )
    expected = [
        ("1", "a", None, at(1)),
        ("1", "b", None, at(1)),
        ("1", "d", at(1), at(5)),
        ("1", "e", at(8), None),
        ("2", "c", None, None),
    ]
    assert_same_rows(build_mapping_history(mapping_df, edits_df), expected)


def test_recovers_only_dropped_readings_that_are_now_mapped(spark, table):
    mapping_df = table(
        "tag_mapping", ("renamed", "a"), ("paused", "b"), ("nameless", None)
    )
    changes = [
        ("renamed", "x", 9),
        ("paused", None, 2),
        ("paused", "y", 6),
        ("nameless", "n", 9),
    ]
    changes += [("added", "z", 3.5), ("gone again", "g", 3), ("gone again", None, 4)]
    edits_df = table(
        "mapping_edits",
        *((0, tagid, name, at(minute)) for tagid, name, minute in changes)
    )
    tag_ids = ["renamed", "paused", "nameless", "added", "gone again", "unknown", None]
    elements_df = spark.createDataFrame(
        [(tagno, at(minute)) for tagno in tag_ids for minute in (1, 4)],
        "tagno string, batch_time timestamp",
    )
    recovered_df = recover_unmapped(elements_df, mapping_df, edits_df)
    assert_same_rows(
        recovered_df.select("tagno", "tagname", "dropped_at", "batch_time"),
        [("paused", "y", at(4), at(6)), ("added", "z", at(1), at(4))],
    )


def test_missing_input_cause_is_first_failing_step(spark, table):
    causes = [
        "unmapped",
        "no_rows",
        "no_window",
        "not_numeric",
        "unreadable_time",
        "too_old",
    ]
    rows = [
        row("no_window", NOON, 1),
        row("not_numeric", NOON, "OFF"),
        row("unreadable_time", "n/a", 1),
        row("unreadable_time", NOON, "OFF"),
        row("too_old", NOON - minutes(6), 1),
        row("just in time", NOON - minutes(5), 1),
        row("ageless", "n/a", 1),
    ]
    tags = [*causes, "just in time", "ageless"]
    windows = [(tag, 5) for tag in tags if tag != "no_window"] + [("ageless", 240)]
    result_df = diagnose_missing_inputs(
        create_archive_df(spark, rows),
        at(0),
        table("tag_mapping", ("1", "no_rows"), (None, "unmapped")),
        table("tag_description", *windows),
        table("model_tags", *((1, slot, tag) for slot, tag in enumerate(tags * 2))),
    )
    assert_same_rows(
        result_df.select("tagname", "cause", "models"),
        [(tag, tag, 1) for tag in causes],
    )
