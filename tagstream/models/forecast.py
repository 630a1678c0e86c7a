"""Forecast each tag's next hourly mean with a single regression pooled across tags.

A tag has only about a day of hourly means, too few to train its own model. Centring each tag on its
latest value and scaling by its median hourly change makes the tags comparable enough to pool.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_trunc,
    lit,
    max_by,
    median,
    nullif,
    try_divide,
    when,
    xxhash64,
)

from tagstream.functions.clock import instant
from tagstream.functions.parsing import is_finite
from tagstream.models import ridge
from tagstream.operators.readings import (
    deduplicate_keep_earliest,
    filter_numeric_values,
)
from tagstream.sources.workspace import materialize

MIN_TRAINING_HOURS = 12


def _aggregate_hourly(archive: DataFrame) -> DataFrame:
    """Compute the mean, median batch mean and last batch mean per tag and processing hour."""
    batches = (
        filter_numeric_values(deduplicate_keep_earliest(archive))
        .groupBy("tagname", "processed_at")
        .agg(F.sum("value_number").alias("total"), count("*").alias("n"))
    )
    batch_mean = col("total") / col("n")
    return batches.groupBy(
        "tagname", date_trunc("hour", "processed_at").alias("hour_start")
    ).agg(
        (F.sum("total") / F.sum("n")).alias("actual"),
        median(batch_mean).alias("median"),
        max_by(batch_mean, "processed_at").alias("closing"),
    )


def hourly_forecast(archive: DataFrame, train_before: datetime) -> DataFrame:
    """Return one-step-ahead forecasts from ``train_before`` on, each using only earlier hours."""
    tag_window = Window.partitionBy("tagname")
    is_training = col("hour_start") < instant(train_before)

    def lag(column: str, hours: int = 1) -> Column:
        return F.lag(column, hours).over(tag_window.orderBy("hour_start"))

    def mask_non_training(column: str) -> Column:
        return when(is_training, col(column))

    history = (
        _aggregate_hourly(archive)
        .withColumn("change", nullif(F.abs(col("median") - lag("median")), lit(0.0)))
        .withColumns(
            {
                "latest": lag("closing"),
                "training_hours": count(mask_non_training("actual")).over(tag_window),
                "baseline": avg(mask_non_training("actual")).over(tag_window),
                "usual": median(mask_non_training("median")).over(tag_window),
                "unit": coalesce(
                    median(mask_non_training("change")).over(tag_window), lit(0.0)
                ),
            }
        )
    )

    def normalise(value: Column) -> Column:
        return try_divide(value - col("latest"), col("unit"))

    raw_features = [lag("median"), lag("closing", 2), lag("median", 2), col("usual")]
    examples = materialize(
        history.withColumns(
            {
                "model_id": lit(0),
                "example_id": xxhash64("tagname", "hour_start"),
                "features": array(*map(normalise, raw_features)),
                "label": normalise(col("actual")),
            }
        ).filter(col("training_hours") >= MIN_TRAINING_HOURS)
    )
    # Constant tags get a zero label (no change), so that a model can always be fitted.
    label = when(is_finite(col("label")), col("label")).otherwise(0.0)
    training_set = examples.filter(is_training & col("latest").isNotNull()).withColumn(
        "label", label
    )
    model = ridge.fit(
        training_set, min_shares=archive.sparkSession.sparkContext.defaultParallelism
    )
    forecast = col("latest") + col("unit") * col("predicted")
    candidates = forecast, col("usual"), lit(0.0)
    return ridge.predict(examples.filter(~is_training), model).select(
        "tagname",
        "hour_start",
        "actual",
        "baseline",
        coalesce(*(when(is_finite(value), value) for value in candidates)).alias(
            "predicted"
        ),
    )
