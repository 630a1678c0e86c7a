"""Compare sequential, iterative and sketch-based aggregations with brute-force references."""

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from tagstream.operators.moments import compute_range_moments
from tagstream.operators.outliers import compute_clipped_baselines
from tagstream.operators.series import detect_flatlines
from tagstream.operators.summaries import estimate_distinct_counts
from tagstream.plans import signals, upkeep
from tagstream.plans.sql_parts import ARCHIVE_CTES
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.plant import NOON, create_archive_df, minutes, row, write_plant


def group_by_tag(query: str, data_dir: str) -> dict[str, list]:
    groups = defaultdict(list)
    for tag, *rest in sorted(
        collect_rows(run_sql(f"WITH {ARCHIVE_CTES} {query}", data_dir))
    ):
        groups[tag].append(rest[0] if len(rest) == 1 else tuple(rest))
    return groups


def reference_downsample(data_dir: str) -> list[tuple]:
    retained = []
    for tag, readings in group_by_tag("FROM observed", data_dir).items():
        retained.append((tag, *readings[0], 0))
        skipped_count = 0
        for time, value in readings[1:]:
            _, last_time, last_value, _ = retained[-1]
            exceeds_deadband = abs(value - last_value) > 0.01 * abs(last_value)
            if exceeds_deadband or time - last_time >= minutes(240):
                retained.append((tag, time, value, skipped_count))
                skipped_count = 0
            else:
                skipped_count += 1
    return retained


def test_downsampling_matches_reference_on_edge_cases(spark, odd_plant, any_limits):
    assert_same_rows(
        upkeep.deadband_thinning(spark, odd_plant), reference_downsample(odd_plant)
    )


def test_downsampling_preserves_state_across_slices(spark, tmp_path, tight_limits):
    rng, size = np.random.default_rng(0), 2000
    series_by_tag = {
        "flat": np.full(size, 5.0),
        "zero": np.zeros(size),
        "noise in the band": 100 + rng.uniform(-0.5, 0.5, size),
        "noise on its edge": 100 + rng.normal(0, 0.4, size),
        "ramp": np.linspace(100, 104, size),
        "counter": 1e5 + np.arange(size),
        "steep rise": np.geomspace(1, 1e6, size),
        "walk through zero": rng.normal(0, 0.01, size).cumsum().round(2),
        "slow walk": -50 + rng.normal(0, 0.03, size).cumsum(),
    }
    rows = [
        row(tag, NOON + timedelta(seconds=int(second)), float(value))
        for tag, values in series_by_tag.items()
        for second, value in zip(rng.choice([0, 0, 1, 30, 120], size).cumsum(), values)
    ]
    rows += [
        row("stopped clock", NOON, float(value)) for value in series_by_tag["ramp"]
    ]
    data_dir = write_plant(tmp_path, tag_archive=rows)
    assert_same_rows(
        upkeep.deadband_thinning(spark, data_dir), reference_downsample(data_dir)
    )


def reference_sigma_clip(values: list[float]) -> tuple:
    retained, iterations = list(map(Fraction, values)), 0
    while True:
        mean, variance = statistics.mean(retained), statistics.pvariance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                float(mean),
                float(variance) ** 0.5,
                iterations,
            )
        retained, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_reference_on_edge_cases(spark, odd_plant, any_limits):
    values_by_tag = group_by_tag("SELECT tagname, number FROM numbers", odd_plant)
    expected = [
        (tag, *reference_sigma_clip(values)) for tag, values in values_by_tag.items()
    ]
    assert_same_rows(signals.clipped_tag_baselines(spark, odd_plant), expected)


def test_sigma_clipping_retains_constant_and_boundary_values(spark, any_limits):
    values_by_tag = {
        "equal": [0.1] * 300,
        "tie": [0.3] * 270 + [7.7] * 30,
        "single": [1.0],
    }
    rows = [
        row(tag, str(i), value)
        for tag in values_by_tag
        for i, value in enumerate(values_by_tag[tag])
    ]
    baselines = collect_rows(compute_clipped_baselines(create_archive_df(spark, rows)))
    assert_same_rows(
        baselines,
        [(tag, *reference_sigma_clip(values)) for tag, values in values_by_tag.items()],
    )
    assert [stddev for tag, _, _, _, stddev, _ in baselines if tag == "equal"] == [0.0]


def test_range_moments_ignore_values_outside_range():
    values = np.random.default_rng(0).normal(1e6, 1, 70)
    values[[0, -1]] = 1e30
    starts = np.triu_indices(69)[0] + 1
    stops = np.triu_indices(69)[1] + 1
    moments = np.stack([np.ones(70), values, np.zeros(70)])
    range_moments = compute_range_moments(moments, starts, stops).T
    for start, stop, (count, mean, m2) in zip(starts, stops, range_moments):
        assert count == stop - start
        if count:
            assert mean == pytest.approx(values[start:stop].mean(), rel=1e-14)
            assert m2 == pytest.approx(values[start:stop].var() * count, rel=1e-7)


def test_flatline_spans_days_and_splits_at_conflicting_readings(spark):
    times = [NOON + timedelta(hours=9 * step) for step in range(16)]
    rows = [
        row("a", time, "12.5" if step % 2 else "12.50")
        for step, time in enumerate(times)
    ]
    rows += [row("a", times[8], 13), row("a", times[3] + minutes(1), "OFF")]
    assert_same_rows(
        detect_flatlines(create_archive_df(spark, rows)),
        [("a", times[0], times[7], 8, 12.5), ("a", times[9], times[15], 7, 12.5)],
    )


@pytest.mark.parametrize("plant", ["odd_plant", "medium_plant"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    query = "SELECT tagname, number FROM typed WHERE tagname IS NOT NULL AND number IS NOT NULL"
    values_by_tag = group_by_tag(query, data_dir)
    estimates = collect_rows(signals.approx_value_quantiles(spark, data_dir))
    assert sorted(tag for tag, *_ in estimates) == sorted(values_by_tag)
    for tag, n, min_value, *quantiles, max_value in estimates:
        values = values_by_tag[tag]
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            assert bisect_left(values, estimate) <= (probability + 0.005) * n + 1
            assert bisect_right(values, estimate) >= (probability - 0.005) * n - 1


@pytest.mark.parametrize("plant", ["odd_plant", "medium_plant"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, plant):
    data_dir = request.getfixturevalue(plant)
    query = f"WITH {ARCHIVE_CTES} SELECT hour_start, list([tagname, timestamp1, value, confidence])"
    readings_by_hour = dict(
        collect_rows(run_sql(f"{query} FROM typed GROUP BY 1", data_dir))
    )
    estimates = collect_rows(signals.approx_distinct_readings(spark, data_dir))
    assert sorted(hour for hour, *_ in estimates) == sorted(readings_by_hour)
    for hour, row_count, *distinct_counts in estimates:
        window_readings = set().union(
            *(readings_by_hour.get(hour - timedelta(hours=lag), ()) for lag in range(5))
        )
        tags = {reading[0] for reading in readings_by_hour[hour]} - {None}
        assert row_count == len(readings_by_hour[hour])
        assert distinct_counts == pytest.approx(
            [len(set(readings_by_hour[hour])), len(tags), len(window_readings)],
            rel=0.03,
        )


def test_distinct_counts_distinguish_readings_by_null_position(spark):
    rows = [
        row(None, "1", None, confidence=None),
        row(None, None, "1", confidence=None),
    ]
    assert_same_rows(
        estimate_distinct_counts(create_archive_df(spark, rows)), [(NOON, 2, 2, 0, 2)]
    )
