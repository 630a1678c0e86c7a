"""Find correlated tags with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

The correlation of two series is the cosine similarity of their centred vectors, so random
hyperplanes (Charikar, 2002) hash correlated tags to the same bucket. Candidates are verified by
matrix products in tiles of bounded size, and tasks emit only the pairs that meet the threshold.
"""

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_trunc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    xxhash64,
)

from tagstream.operators.correlation import varies
from tagstream.operators.groups import Columns, map_groups
from tagstream.operators.joins import join_dimension
from tagstream.operators.readings import (
    deduplicate_keep_earliest,
    filter_numeric_values,
)
from tagstream.schemas import PARTITION_COLUMNS
from tagstream.sources.workspace import materialize

_TAGS_PER_BUCKET = 128
_MIN_BITS = 3


def hourly_profiles(archive: DataFrame) -> DataFrame:
    """Return the hourly means (``profile``) of non-constant tags that cover every archived hour."""
    num_hours = archive.select(*PARTITION_COLUMNS).distinct().count()
    hourly_means = (
        filter_numeric_values(deduplicate_keep_earliest(archive))
        .groupBy("tagname", date_trunc("hour", "processed_at").alias("hour_start"))
        .agg(avg("value_number").alias("mean"))
    )
    profile = sort_array(collect_list(struct("hour_start", "mean")))["mean"]
    is_usable = (count("*") == num_hours) & varies("mean")
    profiles = hourly_means.groupBy("tagname").agg(
        profile.alias("profile"), is_usable.alias("usable")
    )
    return profiles.where("usable").drop("usable")


def _with_lsh_signatures(
    profiles: DataFrame, num_bands: int, num_bits: int
) -> DataFrame:
    """Compute each tag's centred ``unit`` vector and its LSH bucket per band (``codes``)."""

    def compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            series = np.stack(batch["profile"])
            series = series / np.abs(series).max(axis=1, keepdims=True)
            centred = series - series.mean(axis=1, keepdims=True)
            unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            hyperplanes = np.random.default_rng(0).standard_normal(
                (num_bands, unit_vectors.shape[1], num_bits)
            )
            codes = np.column_stack(
                [
                    (unit_vectors @ band > 0) @ (1 << np.arange(num_bits))
                    for band in hyperplanes
                ]
            )
            yield batch[["tagname"]].assign(unit=list(unit_vectors), codes=list(codes))

    return profiles.mapInPandas(
        compute_signatures, "tagname string, unit array<double>, codes array<long>"
    )


def similar_pairs(
    profiles: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-3,
    tile_tags: int = 1000,
) -> DataFrame:
    """Return the tag pairs with a profile correlation of at least ``threshold``.

    Reported correlations are exact. ``miss_rate`` is the false negative rate for a pair exactly at
    the threshold; more strongly correlated pairs are missed less often.
    """
    profiles = materialize(profiles)
    num_bits = max(_MIN_BITS, ceil(log2(max(profiles.count(), 1) / _TAGS_PER_BUCKET)))
    collision_prob = min((1 - acos(threshold) / pi) ** num_bits, 1 - miss_rate)
    num_bands = ceil(log(miss_rate) / log(1 - collision_prob))

    signatures = materialize(_with_lsh_signatures(profiles, num_bands, num_bits))
    bucket_members = signatures.select("*", posexplode("codes").alias("band", "code"))
    oversized_buckets = (
        bucket_members.groupBy("band", "code")
        .agg(F.ceil(count("*") / tile_tags).alias("blocks"))
        .where(col("blocks") > 1)
    )
    num_blocks = coalesce("blocks", lit(1))
    tiles = (
        join_dimension(bucket_members, oversized_buckets, ["band", "code"], "left")
        .withColumn("block", pmod(xxhash64("tagname"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "band",
            "code",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            signum(col("block") - col("partner")).alias("side"),
            "tagname",
            "unit",
            F.slice("codes", 1, col("band")).alias("earlier_codes"),
        )
    )

    def verify_candidates(side, tagname, unit, earlier_codes) -> Columns:
        vectors = np.stack(unit)
        codes = np.stack(earlier_codes)
        left_idx = np.flatnonzero(side <= 0)
        right_idx = np.flatnonzero(side >= 0)
        correlations = vectors[left_idx] @ vectors[right_idx].T
        meets_threshold = correlations >= threshold
        rows, columns = np.nonzero(
            meets_threshold if side.any() else np.triu(meets_threshold, 1)
        )
        left_matches = left_idx[rows]
        right_matches = right_idx[columns]
        # Deduplicate across bands: emit a pair only from the first band in which it collides.
        is_first_collision = ~(codes[left_matches] == codes[right_matches]).any(axis=1)
        return {
            "tag_a": tagname[
                np.minimum(left_matches, right_matches)[is_first_collision]
            ],
            "tag_b": tagname[
                np.maximum(left_matches, right_matches)[is_first_collision]
            ],
            "correlation": np.minimum(
                correlations[rows, columns][is_first_collision], 1.0
            ),
        }

    output_schema = "tag_a string, tag_b string, correlation double"
    pairs = map_groups(
        tiles,
        ["band", "code", "low", "high"],
        verify_candidates,
        output_schema,
        order=["tagname"],
    )
    return pairs.select("tag_a", "tag_b", "correlation")
