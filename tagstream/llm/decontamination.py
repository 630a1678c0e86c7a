"""Find and remove the passages that training documents share with a benchmark.

Hashes of the benchmark's word windows (n-grams) are broadcast, and each document's windows are
checked against them during the scan. Only hash matches are kept, and these are then verified
against the benchmark word for word. Only built-in Spark functions are used.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
matching ignores ASCII case, punctuation and whitespace.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tagstream.llm.frames import (
    attach_results,
    join_results,
    row_key,
    materialize_and_free_shuffle,
    unpack_row,
)
from tagstream.operators.joins import join_dimension

# Java regex matches individually listed characters via a lookup table, much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def _tokenize(column: str) -> Column:
    lowercased = translate(column, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def word_count(column: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(column, lit(_WORD)), lit(0)).cast("long")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = F.slice("words", col("start"), window_words).alias("window")
    return (
        items.withColumn("start", explode(starts)).select("item_id", window).distinct()
    )


def _find_candidate_windows(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return document windows whose hash is in ``hashes``, with their zero-based ``start``."""
    # Join on the first word to skip positions that can't match and get the window lengths to try.
    first_words = broadcast(hashes.select("opening", "length").distinct())
    tokenized = docs.select(row_key(), _tokenize("text").alias("words"))
    exploded = tokenized.select(
        "key", "words", posexplode_outer("words").alias("start", "word")
    )
    window = F.slice("words", col("start") + 1, col("length")).alias("window")
    return (
        exploded.join(first_words, xxhash64("word") == col("opening"))
        .select("key", "start", window)
        .join(
            broadcast(hashes.select("hash")), xxhash64("window") == col("hash"), "semi"
        )
    )


def _spans_to_positions(spans: Column) -> Column:
    """Return the sorted distinct positions covered by the spans."""
    covered = transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    return sort_array(array_distinct(flatten(covered)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into half-open spans of consecutive values."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_windows: int = 4_000_000,
) -> DataFrame:
    """Return one materialized row per document that shares a window with a ``benchmark`` item.

    A window is ``window_words`` consecutive words of an item's ``text``, or an entire shorter item.
    Each row has the document's ``key``, the number of matched words (``n_hit``), their ``spans``
    (zero-based ``start``, exclusive ``end``), and the sorted distinct ``item_ids``. Pass the result
    to ``mark_leaks``, ``drop_leaking_documents`` or ``remove_leaked_spans``.

    About ``broadcast_windows`` hashes are broadcast at a time; a larger benchmark takes several
    scans. Null and empty texts have no windows. Items with a null id are matched but omitted from
    ``item_ids``. Duplicate documents and items have no effect. The result is empty if either input
    is empty.
    """
    windows = materialize_and_free_shuffle(_benchmark_windows(benchmark, window_words))
    hashes = windows.select(
        xxhash64("window").alias("hash"),
        xxhash64(col("window")[0]).alias("opening"),
        size("window").alias("length"),
    ).distinct()
    num_scans = hashes.count() // broadcast_windows + 1
    buckets = (
        hashes.filter(pmod("hash", lit(num_scans)) == scan) for scan in range(num_scans)
    )
    candidates = reduce(
        DataFrame.union,
        (
            materialize_and_free_shuffle(_find_candidate_windows(docs, bucket))
            for bucket in buckets
        ),
    )

    span = struct("start", (col("start") + size("window")).alias("end"))
    leaks = (
        join_dimension(candidates, windows, ["window"])
        .groupBy("key")
        .agg(
            _spans_to_positions(collect_set(span)).alias("places"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = size("places").cast("long").alias("n_hit")
    return materialize_and_free_shuffle(
        leaks.select(
            "key", n_hit, _positions_to_spans(col("places")).alias("spans"), "item_ids"
        )
    )


def mark_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``n_hit``, ``spans`` and ``item_ids``, overwriting existing columns with those names.

    Uncontaminated documents get 0 and empty arrays.
    """
    defaults = {"n_hit": lit(0), "spans": array(), "item_ids": array()}
    marked = attach_results(docs, row_key(), leaks)
    return marked.withColumns(
        {name: coalesce(name, defaults[name]) for name in defaults}
    )


def drop_leaking_documents(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the uncontaminated documents unchanged."""
    return attach_results(docs, row_key(), leaks.select("key"), "anti")


def remove_leaked_spans(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove each matched word from ``text``, along with its trailing punctuation and whitespace.

    All rows are kept, and the remaining text and other columns are unchanged.
    """
    df = docs.select(row_key(), struct("*").alias("row"))
    df = join_results(df, leaks.select("key", "spans"), "key", "left")
    text, spans = col("row.text"), col("spans")
    tokens = regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    df = df.withColumn("pieces", when(spans.isNotNull(), tokens))
    unmatched = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], size("pieces")),
        lambda start, end: array_join(F.slice("pieces", start + 1, end - start), ""),
    )
    cleaned = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(unmatched, "")
    )
    return unpack_row(df, {"text": coalesce(cleaned, text)})
