"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    first,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tagstream.llm.tokens import SLICE_BYTES, slice_by_bytes
from tagstream.operators.joins import max_broadcast_rows, fits_broadcast, salted_join
from tagstream.session import settings
from tagstream.sources.workspace import materialize

FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Each key sets two bits in one 64-bit word of the Bloom filter. At this many keys per word, the
# filter still rejects about 60% of non-matching keys.
_KEYS_PER_WORD = 32


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with settings(df.sparkSession, FREE_SHUFFLE_FILES):
        return materialize(df)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small enough, else sort-merge."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def _split_by_bloom_filter(
    rows: DataFrame, results: DataFrame, on: str, words: int
) -> tuple[DataFrame, DataFrame]:
    """Return possible matches and definite misses, using a Bloom filter of ``words`` longs."""
    key_hash = xxhash64(on)
    word_index = pmod(key_hash, lit(words))
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (52, 58)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = results.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    bloom = broadcast(materialize_and_free_shuffle(bloom))
    might_match = (word_index == bloom["bloom_word"]) & (
        mask.bitwiseAND(bloom["bloom_bits"]) == mask
    )
    return rows.join(bloom, might_match, "semi"), rows.join(bloom, might_match, "anti")


def join_results(
    rows: DataFrame, results: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join full-text rows to materialized ``results`` with an inner, left or anti join.

    Broadcasts the results if they fit, and otherwise uses a shuffle join with hot keys salted.
    If a Bloom filter of the join keys can be broadcast, the rows it rejects skip the shuffle.
    """
    if fits_broadcast(results):
        return rows.join(broadcast(results), on, how)
    words = max_broadcast_rows(rows.sparkSession, fields=2)
    if results.count() > words * _KEYS_PER_WORD:
        return salted_join(rows, results, [on], how)
    candidates, unmatched = _split_by_bloom_filter(rows, results, on, words)
    joined = salted_join(candidates, results, [on], how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def row_key(*extra_columns: str) -> Column:
    """Build a document key that handles null or duplicate ids. It sorts by id, nulls last."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(
        is_null_id, "doc_id", xxhash64("text").alias("text_hash"), *extra_columns
    ).alias("key")


def unpack_row(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing ``columns``."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    packed = rows.select(struct("*").alias("row"), result.alias("result"))
    field_names = packed.schema["result"].dataType.names
    return unpack_row(packed, {name: col("result")[name] for name in field_names})


def attach_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join materialized ``results`` to documents on ``key``, avoiding column name conflicts.

    Result columns replace document columns with the same names.
    """
    packed = docs.select(key.alias("key"), struct("*").alias("row"))
    joined = join_results(packed, results, "key", how)
    return unpack_row(joined, {name: col(name) for name in joined.columns[2:]})


def hash_fraction(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sample_examples(
    examples: DataFrame, fraction: Column | float, *aggregations: Column
) -> DataFrame:
    """Deterministically sample about ``fraction`` of the distinct (``text``, ``label``) pairs.

    Each pair gets a ``draw`` in [0, 1), which can be used to trim the sample to an exact size,
    and the ``aggregations`` computed over its rows.
    """
    sampled = examples.withColumn(
        "draw", hash_fraction("text", "label") / fraction
    ).filter("draw < 1")
    return sampled.groupBy("draw", "label").agg(
        first("text").alias("text"), *aggregations
    )


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF that applies ``batch_fn`` to size-limited batches of valid UTF-8 text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[batch]) for batch in slice_by_bytes(texts, max_bytes)]
        )

    text_udf = arrow_udf(apply_in_batches, return_type)
    return lambda text: text_udf(make_valid_utf8(text))
