"""Feature selection, input validation and training jobs for the plant's models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagstream.functions.clock import instant
from tagstream.models import ridge, soft_sensor
from tagstream.models.anomalies import anomaly_scores
from tagstream.models.forecast import hourly_forecast
from tagstream.models.imputation import impute_missing, every_tenth_cell
from tagstream.models.modes import find_modes
from tagstream.models.patterns import input_patterns
from tagstream.models.registry import ModelRegistry
from tagstream.models.similarity import hourly_profiles, similar_pairs
from tagstream.operators.correlation import input_correlations, window_correlations
from tagstream.sources.tables import PlantTables
from tagstream.sources.workspace import new_scratch_path

# Train/test cutoff: earlier data is used for training, and the rest is held out.
TRAIN_BEFORE = datetime(2024, 12, 31, 20, tzinfo=UTC)


def window_class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each input's 1, 5, 10 and 240 minute averages with its model's assays."""
    plant = PlantTables(spark, data_dir)
    return window_correlations(plant.samples, plant.archive, plant.model_tags)


def model_tag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each model's inputs to find redundant ones."""
    plant = PlantTables(spark, data_dir).fitted()
    return input_correlations(plant.archive, plant.model_tags)


def similar_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated tags across the plant that could substitute for each other."""
    return similar_pairs(hourly_profiles(PlantTables(spark, data_dir).archive))


def soft_sensor_regression(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    registry_dir: str | None = None,
) -> DataFrame:
    """Train and publish one regression per model, then load them to score the held-out samples."""
    plant = PlantTables(spark, data_dir)
    inputs = soft_sensor.sample_inputs(plant.samples, plant.archive, plant.model_tags)
    registry = ModelRegistry(spark, registry_dir or new_scratch_path(spark, "models"))
    version = registry.publish(soft_sensor.train(inputs, train_before))

    held_out = inputs.filter(col("sampled_at") >= instant(train_before))
    return ridge.predict(held_out, registry.load(version)).select(
        "sample_id",
        "model_id",
        "assay",
        col("mean_label").alias("baseline"),
        "predicted",
    )


def tag_hourly_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return the forecast and actual mean for each tag and held-out hour."""
    return hourly_forecast(PlantTables(spark, data_dir).archive, train_before)


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model's plant unit to one of four operating modes per ten-minute interval."""
    plant = PlantTables(spark, data_dir)
    return find_modes(input_patterns(plant.archive, plant.model_tags))


def input_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each model's inputs per ten-minute interval."""
    plant = PlantTables(spark, data_dir)
    return anomaly_scores(input_patterns(plant.archive, plant.model_tags))


def missing_input_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each model's missing inputs, masking a tenth of its cells for evaluation."""
    plant = PlantTables(spark, data_dir)
    return impute_missing(plant.archive, plant.model_tags, hidden=every_tenth_cell())
