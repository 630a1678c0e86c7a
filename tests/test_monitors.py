"""Stateful stream tests: varying batch sizes, redelivered batches and intermediate output."""

import pytest
from tagstream.schemas import ARCHIVE_SCHEMA
from tagstream.sources.catalog import Table
from tagstream.streaming import monitors
from tagstream.streaming.window_averages import start_window_averages
from tests.compare import assert_same_rows
from tests.plant import NOON, create_archive_df, minutes, row


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to a directory and returns a stream reading from it."""

    def append_rows(*rows):
        create_archive_df(spark, rows).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        return spark.readStream.schema(ARCHIVE_SCHEMA).parquet(str(tmp_path / "feed"))

    return append_rows


def test_silence_alert_opens_before_tag_resumes(spark, tmp_path, feed):
    description = Table.in_scratch(spark, "description")
    windows = [("a", 5), ("a", 10)]
    description.append(spark.createDataFrame(windows, "tagname string, windowsec int"))
    alerts = Table.in_scratch(spark, "alerts", "heard_on")

    def ingest_and_read_alerts(value, minute):
        stream_df = feed(row("a", None, value, NOON + minutes(minute)))
        checkpoint = str(tmp_path / "checkpoint")
        monitors.start_silence_alerts(
            stream_df, description.name, alerts, checkpoint
        ).awaitTermination()
        return alerts.read(["last_heard", "resumed_at"])

    assert_same_rows(ingest_and_read_alerts(1, 0), [])
    assert_same_rows(ingest_and_read_alerts("OFF", 6), [])
    assert_same_rows(ingest_and_read_alerts("OFF", 7), [(NOON, None)])
    assert_same_rows(ingest_and_read_alerts(2, 9), [(NOON, NOON + minutes(9))])


def test_window_averages_retain_only_readings_needed_for_deduplication(
    spark, tmp_path, feed
):
    description = Table.in_scratch(spark, "description")
    description.append(
        spark.createDataFrame([("a", 5)], "tagname string, windowsec int")
    )
    averages = Table.in_scratch(spark, "averages", "period")
    checkpoint = tmp_path / "checkpoint"

    def run_batch(*rows):
        query = start_window_averages(
            feed(*rows), description.name, averages, str(checkpoint)
        )
        query.awaitTermination()

    early = NOON - minutes(600)
    late = NOON + minutes(240)
    run_batch(row("a", "unreadable", 1, early))
    run_batch(
        row("a", early, 1, early),
        row("a", early, 1, early),
        row("a", NOON, 2, confidence=None),
    )
    run_batch(
        row("a", NOON, 4, NOON + minutes(1)), row("b", late, 0, NOON + minutes(1))
    )
    recent_df = spark.read.parquet(str(checkpoint / "recent"), recursiveFileLookup=True)
    assert_same_rows(recent_df.select("value"), [("2",), ("4",), ("0",)])
    assert not (checkpoint / "state").exists()

    run_batch(
        row("a", NOON, 2, late, None), row("a", NOON, 4, late), row("a", NOON, 9, late)
    )
    assert_same_rows(
        averages.read(["window_start", "n", "avg"]), [(early, 1, 1.0), (NOON, 3, 5.0)]
    )
