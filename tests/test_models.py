"""Tests for model output rows, accuracy on held-out data and absence of data leakage."""

import shutil
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from tagstream.models.similarity import similar_pairs
from tagstream.operators.skew import GROUP_ROWS_SETTING
from tagstream.plans import models
from tagstream.plans.models_sql import (
    ALL_SIMILAR_TAG_PAIRS,
    CELLS_TO_ESTIMATE,
    HELD_OUT_HOURS,
    HELD_OUT_SAMPLES,
    STANDARDISED_CELLS,
)
from tagstream.session import settings
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def fraction_beating_baseline(
    result_df, truth_col: str, estimate_col: str, factor: float
) -> float:
    pdf = result_df.toPandas().dropna(subset=truth_col)
    error, baseline_error = (
        abs(pdf[name] - pdf[truth_col]) for name in (estimate_col, "baseline")
    )
    return (error <= factor * baseline_error).mean()


@pytest.mark.parametrize(
    ("plan", "statement", "truth", "estimate", "factor"),
    [
        (models.soft_sensor_regression, HELD_OUT_SAMPLES, "assay", "predicted", 0.6),
        (models.tag_hourly_forecast, HELD_OUT_HOURS, "actual", "predicted", 0.8),
        (models.missing_input_estimates, CELLS_TO_ESTIMATE, "actual", "estimate", 0.75),
    ],
    ids=["soft sensor", "forecast", "imputation"],
)
class TestEstimates:
    def test_held_out_accuracy(
        self, spark, medium_plant, plan, statement, truth, estimate, factor
    ):
        result_df = plan(spark, medium_plant)
        assert_matches_sql(result_df.drop(estimate), statement, medium_plant)
        assert fraction_beating_baseline(result_df, truth, estimate, factor) > 0.6

    @pytest.mark.usefixtures("tight_limits")
    def test_handles_edge_case_rows(
        self, spark, odd_plant, plan, statement, truth, estimate, factor
    ):
        result_df = plan(spark, odd_plant)
        assert_matches_sql(result_df.drop(estimate), statement, odd_plant)
        assert np.isfinite(result_df.toPandas()[estimate]).all()


def create_corrupted_copy(data_dir: str, output_dir, **mutators) -> str:
    """Copy a plant dataset and apply synthetic corruption in place to the named tables of the copy."""
    shutil.copytree(data_dir, output_dir, dirs_exist_ok=True)
    for name, mutate in mutators.items():
        pdf = pd.read_parquet(output_dir / f"{name}.parquet", dtype_backend="pyarrow")
        mutate(pdf)
        pdf.to_parquet(output_dir / f"{name}.parquet")
    return str(output_dir)


def test_future_data_does_not_leak_into_predictions(spark, odd_plant, tmp_path):
    cutoff = datetime(2025, 1, 1)

    def corrupt_values(pdf):
        is_after_cutoff = (pdf.year == 2025) & (
            pdf.processed_timestamp > "2025-01-01 00:00:01"
        )
        pdf.loc[is_after_cutoff, "value"] = "21"

    def corrupt_assays(pdf):
        pdf.loc[pdf.sampled_at >= models.TRAIN_BEFORE.replace(tzinfo=None), "assay"] = (
            0.0
        )

    mutators = {"tag_archive": corrupt_values, "lab_samples": corrupt_assays}
    corrupted_dir = create_corrupted_copy(odd_plant, tmp_path, **mutators)
    early_samples = run_sql(
        f"FROM lab_samples WHERE sampled_at <= '{cutoff}'", odd_plant
    )

    def collect_predictions(data_dir: str) -> list[tuple]:
        assays_df = models.soft_sensor_regression(spark, data_dir).drop("assay")
        forecast_df = models.tag_hourly_forecast(spark, data_dir).drop("actual")
        return [
            *collect_rows(
                assays_df.where(
                    col("sample_id").isin(early_samples["sample_id"].to_pylist())
                )
            ),
            *collect_rows(forecast_df.where(f"hour_start <= '{cutoff}'")),
        ]

    assert_same_rows(collect_predictions(corrupted_dir), collect_predictions(odd_plant))


def test_held_out_cells_do_not_leak_into_estimates(spark, odd_plant, tmp_path):
    def corrupt_held_out_cells(pdf):
        timestamps = pd.to_datetime(pdf.processed_timestamp, format="ISO8601")
        seconds = timestamps.astype("datetime64[s]")
        is_held_out = (seconds.astype("int64") // 600 + 7) % 10 == 0
        is_unique = ~pdf.duplicated(
            ["tagname", "timestamp1", "value", "confidence"], keep=False
        )
        in_slot_7 = (pdf.tagname == "U1.AI101.PV") & pdf.value.str.startswith("2")
        pdf.loc[is_held_out & is_unique & in_slot_7.fillna(False), "value"] += "e1"

    corrupted_dir = create_corrupted_copy(
        odd_plant, tmp_path, tag_archive=corrupt_held_out_cells
    )
    before_df = models.missing_input_estimates(spark, odd_plant)
    after_df = models.missing_input_estimates(spark, corrupted_dir)
    assert (
        after_df.where("actual > 100").count() > before_df.where("actual > 100").count()
    )
    assert_same_rows(
        *(df.where("model_id = 1").drop("actual") for df in (after_df, before_df))
    )

    # Model 2 also has the tag in a lower slot, so those cells are inputs and its estimates must change.
    corrupted_tag_filter = "model_id = 2 AND tagname = 'U1.AI101.PV'"
    estimates = [
        set(df.where(corrupted_tag_filter).toPandas().estimate)
        for df in (after_df, before_df)
    ]
    assert estimates[0] != estimates[1]


@pytest.mark.parametrize(
    "plan",
    [models.soft_sensor_regression, models.tag_hourly_forecast, models.operating_modes],
)
def test_splitting_model_across_tasks_preserves_results(spark, small_plant, plan):
    expected = collect_rows(plan(spark, small_plant))
    with settings(spark, {GROUP_ROWS_SETTING: 150}):
        assert_same_rows(plan(spark, small_plant), expected)
    assert expected


def reference_patterns(data_dir: str) -> dict[int, pd.DataFrame]:
    cells_pdf = run_sql(STANDARDISED_CELLS, data_dir).to_pandas()
    return {
        model_id: pdf.pivot(index="interval_start", columns="tagname", values="z")
        for model_id, pdf in cells_pdf.groupby("model_id")
    }


def group_by_model(df) -> dict[int, pd.DataFrame]:
    return dict(list(df.toPandas().sort_values("interval_start").groupby("model_id")))


def check_kmeans_convergence(spark, data_dir: str) -> float:
    """Assert the modes are a k-means fixed point and return the fraction of variance unexplained."""
    expected = reference_patterns(data_dir)
    actual = group_by_model(models.operating_modes(spark, data_dir))
    assert actual.keys() == expected.keys()
    for model_id, pdf in actual.items():
        assert list(pdf.interval_start) == list(expected[model_id].index)
        assert set(pdf.mode_id) <= {0, 1, 2, 3}
        points, modes = expected[model_id].fillna(0).to_numpy(), pdf.mode_id.to_numpy()
        centroids = {mode: points[modes == mode].mean(axis=0) for mode in set(modes)}
        assigned_sq_dist = ((points - [centroids[mode] for mode in modes]) ** 2).sum(
            axis=1
        )
        nearest_sq_dist = np.min(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
            axis=0,
        )
        np.testing.assert_allclose(pdf.distance, assigned_sq_dist, atol=1e-9)
        np.testing.assert_allclose(assigned_sq_dist, nearest_sq_dist, atol=1e-9)
    total_sum_of_squares = sum(
        (patterns**2).sum().sum() for patterns in expected.values()
    )
    return sum(pdf.distance.sum() for pdf in actual.values()) / total_sum_of_squares


def test_operating_modes_explain_sufficient_variance(spark, medium_plant):
    assert check_kmeans_convergence(spark, medium_plant) < 0.6


def test_operating_modes_converge_when_model_exceeds_task_limit(
    spark, odd_plant, tight_limits
):
    assert check_kmeans_convergence(spark, odd_plant) < 1


@pytest.mark.parametrize("plant", ["odd_plant", "small_plant"])
def test_anomaly_scores_match_svd_residuals(spark, request, tight_limits, plant):
    data_dir = request.getfixturevalue(plant)
    patterns = reference_patterns(data_dir)
    expected = {
        model_id: pdf for model_id, pdf in patterns.items() if pdf.shape[1] >= 5
    }
    actual = group_by_model(models.input_anomaly_scores(spark, data_dir))
    assert actual.keys() == expected.keys()
    for model_id, pdf in actual.items():
        points = expected[model_id].fillna(0).to_numpy()
        residual_components = np.linalg.svd(points, full_matrices=False)[2][3:]
        assert list(pdf.present) == list(expected[model_id].count(axis=1))
        np.testing.assert_allclose(
            pdf.score, ((points @ residual_components.T) ** 2).sum(axis=1), atol=1e-8
        )


def assert_most_pairs_found(actual, expected: list[tuple]) -> None:
    actual = collect_rows(actual)
    pair_keys = {pair[:2] for pair in actual}
    assert_same_rows(actual, [pair for pair in expected if pair[:2] in pair_keys])
    assert len(actual) >= 0.98 * len(expected) > 0


def test_similar_pairs_recall_on_plant_data(spark, medium_plant):
    expected = collect_rows(run_sql(ALL_SIMILAR_TAG_PAIRS, medium_plant))
    assert_most_pairs_found(models.similar_tag_pairs(spark, medium_plant), expected)


def test_tiling_skewed_bucket_does_not_drop_or_duplicate_pairs(spark):
    series = np.random.default_rng(0).normal(size=(300, 24))
    series[:100] = series[0] + 0.22 * series[100:200]
    tag_names = [f"tag{i:03}" for i in range(300)]
    correlations = np.corrcoef(series)
    similar_indices = np.argwhere(np.triu(correlations >= 0.95, 1))
    expected = [
        (tag_names[a], tag_names[b], float(correlations[a, b]))
        for a, b in similar_indices
    ]
    schema = "tagname string, profile array<double>"
    profiles_df = spark.createDataFrame(zip(tag_names, series.tolist()), schema)
    assert_most_pairs_found(similar_pairs(profiles_df, tile_tags=25), expected)
