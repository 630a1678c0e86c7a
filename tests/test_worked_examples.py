"""Compare reports on small inputs with hand-calculated results."""

from datetime import datetime, timedelta

from tagstream.plans import models, quality, signals, snapshots
from tests.compare import assert_same_rows
from tests.plant import NOON, minutes, row, write_plant


def at(offset_minutes: float) -> datetime:
    return NOON + minutes(offset_minutes)


def test_spike_detection(spark, tmp_path):
    # Mean 0 and sample standard deviation 1; the first value is on the four-hour window boundary.
    history = [0, *[1, -1] * 5]
    candidates = {"spike": 4.5, "within": 3.9}
    rows = [
        row(tag, at(n), value) for tag in candidates for n, value in enumerate(history)
    ]
    rows += [row(tag, at(240), value) for tag, value in candidates.items()]
    rows += [row("short", at(n), value) for n, value in enumerate([*history[:9], 99])]
    rows += [row("flat", at(n), value) for n, value in enumerate([*[5] * 11, 99])]
    actual_df = signals.spike_readings(
        spark, write_plant(tmp_path, tag_archive=rows * 2)
    )
    assert_same_rows(actual_df, [("spike", at(240), 4.5, 11, 0.0, 1.0)])


def test_resampling(spark, tmp_path):
    points = [(0.5, 0), (0.5, 20), (3, 35), (243.5, 1), (600, 7)]
    data_dir = write_plant(
        tmp_path, tag_archive=[row("a", at(n), value) for n, value in points]
    )
    expected = [
        (1, 10.0, 15.0, 30),
        (2, 10.0, 25.0, 90),
        (3, 35.0, 35.0, 0),
        (600, 7.0, 7.0, 0),
    ]
    actual_df = signals.minute_resample(spark, data_dir)
    assert_same_rows(actual_df, [("a", at(n), *values) for n, *values in expected])


def test_time_weighted_averages(spark, tmp_path):
    points = [(20, 10), (50, 30), (50, 70), (135, 0), (376, 99)]
    data_dir = write_plant(
        tmp_path, tag_archive=[row("a", at(n), value) for n, value in points]
    )
    expected = [
        ("a", at(0), 2400, 20.0),
        ("a", at(60), 3600, 50.0),
        ("a", at(120), 900, 50.0),
    ]
    assert_same_rows(signals.time_weighted_averages(spark, data_dir), expected)


def test_arrival_lags(spark, tmp_path):
    rows = [row("a", NOON - timedelta(seconds=lag), "ON") for lag in (-5, 60, 61, 900)]
    rows += [
        row("a", at(-1), "ON", at(30)),
        row("a", "n/a", 1),
        row("b", at(-1), 1, at(0.01)),
    ]
    windows = [("a", 0), ("a", 1), ("a", 5)]
    data_dir = write_plant(tmp_path, tag_archive=rows, tag_description=windows)
    expected = [("a", 4, -5, 60, 900, 900, 2), ("b", 1, 60, 60, 60, 60, None)]
    assert_same_rows(quality.arrival_lag_profile(spark, data_dir), expected)


def test_coverage_and_fill_rates(spark, tmp_path):
    rows = [row("text", at(n), "ON", at(n)) for n in (0, 1, 2, 3, 4, 5, 8, 130)]
    rows += [row("a", at(1), 1, at(1)), row("a", at(8), 1, at(8))]
    data_dir = write_plant(
        tmp_path,
        tag_archive=rows,
        tag_description=[("a", 1), ("text", 240)],
        model_tags=[(1, 1, "a"), (1, 2, "text"), (2, 1, "a"), (2, 2, "silent")],
    )
    expected_coverage = [("a", 8, 3, 3), ("text", 8, 0, 8), ("silent", 8, 0, 8)]
    assert_same_rows(
        snapshots.snapshot_tag_coverage(spark, data_dir), expected_coverage
    )

    # The empty hour before the last batch excludes earlier readings even from the longest window class.
    fill_counts = {1: 3, 5: 6, 10: 6, 240: 6}
    expected_rates = [("a", window, 8, n, n / 8) for window, n in fill_counts.items()]
    expected_rates += [("text", window, 8, 0, 0.0) for window in fill_counts]
    assert_same_rows(snapshots.window_class_fill_rates(spark, data_dir), expected_rates)


def test_window_class_comparison(spark, tmp_path):
    # Per-sample averages are 1, 2, 3 over one minute, 3, 2, 1 over five, and 2, 2, 2 over longer windows.
    values = {0: (1, 5, 0), 300: (2, 2, 2), 600: (3, -1, 4)}
    rows = [
        row("a", at(n - lag), v)
        for n in values
        for lag, v in zip((1, 5, 10), values[n])
    ]
    data_dir = write_plant(
        tmp_path,
        tag_archive=rows * 2,
        model_tags=[(1, 1, "a"), (1, 2, "a")],
        lab_samples=[(n, 1, at(n), 10.0 + n) for n in (0, 300, 600, 900)],
    )
    correlations = {1: 1.0, 5: -1.0, 10: None, 240: None}
    expected = [(1, "a", window, 3, value) for window, value in correlations.items()]
    assert_same_rows(models.window_class_comparison(spark, data_dir), expected)


def test_clock_offset_episodes(spark, tmp_path):
    offsets = [2, 3, 1, 2, *[-11] * 4, 0, *[-11] * 5]
    rows = [
        row(None, at(20 * n + offset), "", at(20 * n))
        for n, offset in enumerate(offsets)
    ]
    rows += [row("a", at(2), 1, at(10)), row("a", "1/1/1970 0:00:00", 1, tagno="2")]
    epoch_offset_seconds = -int((NOON - datetime(1970, 1, 1)).total_seconds())
    assert_same_rows(
        quality.clock_offset_episodes(spark, write_plant(tmp_path, tag_archive=rows)),
        [
            ("1", "ahead", at(0), at(20), 2, 120, 180),
            ("1", "ahead", at(60), at(60), 1, 120, 120),
            ("1", "behind", at(180), at(260), 5, -660, -660),
            ("2", "reset", NOON, NOON, 1, epoch_offset_seconds, epoch_offset_seconds),
        ],
    )


def test_backfill_audit(spark, tmp_path):
    archived_names = {"1": "a", "2": "b", "3": "c", "4": "d"}
    data_dir = write_plant(
        tmp_path,
        tag_archive=[
            row(name, NOON, tagno, tagno=tagno)
            for tagno, name in archived_names.items()
        ],
        tag_mapping=[("1", "a"), ("2", "a"), ("3", "c"), ("3", "e")],
        tag_description=[(name, 5) for name in "abcde"],
        model_tags=[(1, slot, name) for slot, name in enumerate("abce")],
    )
    expected = [(NOON, "a", 1.0, 1.5), (NOON, "b", 2.0, None), (NOON, "e", None, 3.0)]
    assert_same_rows(snapshots.snapshot_backfill_audit(spark, data_dir), expected)
