"""Data quality checks on landed files, given as rows of ``file_name``, ``arrived_at`` and ``content``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    count,
    count_if,
    explode,
    floor,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    sha2,
    size,
    split,
    struct,
    unhex,
    unix_micros,
    when,
)

from tagstream.functions.clock import MICROS
from tagstream.operators.joins import join_dimension
from tagstream.sources.tag_xml import (
    TAG_START_PATTERN,
    split_into_fragments,
    parse_fragments,
)
from tagstream.sources.workspace import materialize

LINE_END = r"\r\n|\r|\n"


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's size, ``status`` and counts of lines, start tags, valid elements and readings."""
    content = col("content")
    has_unterminated_line = (
        (content != "") & ~content.endswith("\n") & ~content.endswith("\r")
    )
    fragments = split_into_fragments(
        files.select(
            "file_name",
            octet_length(content).cast("long").alias("size_bytes"),
            has_unterminated_line.cast("int").alias("open_lines"),
            content.rlike(r"[^ \t\r\n]").alias("has_text"),
            content,
        )
    )
    fragments_with_counts = fragments.withColumns(
        {
            "line_ends": regexp_count("piece", lit(LINE_END)),
            "starts": regexp_count("piece", lit(TAG_START_PATTERN)),
        }
    )
    first_row_flag = col("first_in_piece").cast("int")
    counts = (
        parse_fragments(fragments_with_counts)
        .groupBy("file_name", "size_bytes", "open_lines", "has_text")
        .agg(
            (F.sum(col("line_ends") * first_row_flag) + col("open_lines")).alias(
                "line_count"
            ),
            F.sum(col("starts") * first_row_flag).alias("tag_starts"),
            count_if("sound").alias("sound_elements"),
            F.sum(size("tagdata")).alias("readings"),
        )
    )
    status = (
        when(~col("has_text"), "empty")
        .when(col("tag_starts") == 0, "no_tags")
        .when(col("sound_elements") < col("tag_starts"), "damaged")
        .otherwise("ok")
    )
    return counts.withColumn("status", status).drop("open_lines", "has_text")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files with duplicate content, each paired with its original. Only digests are shuffled."""
    digests = materialize(
        files.filter(col("content") != "").select(
            "file_name", "arrived_at", unhex(sha2("content", 256)).alias("digest")
        )
    )
    earliest_file = F.min(struct("arrived_at", "file_name"))
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(earliest_file.alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(
            "digest",
            col("first.file_name").alias("original_file"),
            col("first.arrived_at").alias("original_at"),
            "copies",
        )
    )
    delay = floor((unix_micros("arrived_at") - unix_micros("original_at")) / MICROS)
    return (
        join_dimension(digests, materialize(duplicate_groups), ["digest"])
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "original_file", delay.alias("delay_seconds"), "copies")
    )


def matching_lines(files: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return one row per file, line and matching ``word``, with a 1-based ``line_number``."""
    if not words or not all(words):
        raise ValueError("Give at least one word, and no empty one")
    exploded_lines = posexplode(split("content", LINE_END)).alias("index", "line")
    lines = files.select("file_name", exploded_lines)
    return (
        lines.withColumn("word", explode(lit(sorted(set(words)))))
        .filter(contains("line", "word"))
        .select(
            "word",
            "file_name",
            (col("index") + 1).cast("long").alias("line_number"),
            "line",
        )
    )


def count_matches(matches: DataFrame) -> DataFrame:
    """Summarise ``matching_lines`` per word and file."""
    return matches.groupBy("word", "file_name").agg(
        count("*").alias("matching_lines"), F.min("line_number").alias("first_line")
    )
