"""Build input patterns: one feature vector per model and ten-minute processing-time interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    nanvl,
    stddev_pop,
    timestamp_seconds,
    transform,
    try_divide,
    unix_seconds,
)

from tagstream.functions.clock import MINUTE, floor_to_multiple
from tagstream.operators.correlation import varies
from tagstream.operators.joins import fan_out
from tagstream.operators.mapping import filter_listed_tags
from tagstream.operators.readings import (
    deduplicate_keep_earliest,
    filter_numeric_values,
)
from tagstream.operators.vectors import model_slots, to_vectors
from tagstream.sources.workspace import materialize

INTERVAL_SECONDS = 10 * MINUTE


def interval_cells(archive: DataFrame, model_tags: DataFrame) -> DataFrame:
    """Compute each model tag's mean value (``cell``) per ``interval_start``."""
    interval_start = timestamp_seconds(
        floor_to_multiple(unix_seconds("processed_at"), INTERVAL_SECONDS)
    )
    readings = filter_numeric_values(
        deduplicate_keep_earliest(filter_listed_tags(archive, model_tags))
    )
    interval_means = readings.groupBy(
        "tagname", interval_start.alias("interval_start")
    ).agg(avg("value_number").alias("cell"))
    return materialize(interval_means)


def distinct_inputs(model_tags: DataFrame) -> DataFrame:
    """Deduplicate each model's tags, keeping the lowest ``slot``."""
    return model_tags.groupBy("model_id", "tagname").agg(F.min("slot").alias("slot"))


def input_patterns(archive: DataFrame, model_tags: DataFrame) -> DataFrame:
    """Build ``features`` per model and interval from the standardised means of non-constant tags.

    Missing values are filled with 0, the tag's standardised mean. ``present`` counts the
    non-missing values.
    """
    interval_means = interval_cells(archive, model_tags)
    scaling_stats = (
        interval_means.groupBy("tagname")
        .agg(
            avg("cell").alias("center"),
            stddev_pop("cell").alias("scale"),
            varies("cell").alias("varies"),
        )
        .filter("varies")
    )
    slots = model_slots(distinct_inputs(model_tags).join(scaling_stats, "tagname"))
    z_score = try_divide(col("cell") - col("center"), col("scale"))
    model_inputs = fan_out(
        interval_means, materialize(slots), ["tagname"], by="interval_start"
    )
    vectors = to_vectors(
        model_inputs.withColumn("feature", z_score),
        ["model_id", "interval_start"],
        count("*").cast("int").alias("present"),
    )
    zero = lit(0.0)
    filled_features = transform(
        "features", lambda value: nanvl(coalesce(value, zero), zero)
    )
    return materialize(vectors.withColumn("features", filled_features))
