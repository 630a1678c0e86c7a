"""Parse tag XML: ``<tag tagno><tagdata timestamp><value/><confidence/></tagdata>...</tag>``.

Spark's XML file source stops reading a file at its first malformed element, and reads each file in
one task. This module first splits the text into *fragments* that end at ``</tag>``. Fragments are
distributed regardless of file size, and ``from_xml`` validates each element independently.

``from_xml`` creates a new parser for each element. A task that already holds the file bytes can
bypass it for *plain* elements: those whose structure is well-formed and that need no decoding.
"""

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat,
    floor,
    from_xml,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from tagstream.functions.parsing import with_columns_evaluated_once
from tagstream.schemas import TAG_ELEMENT_SCHEMA
from tagstream.session import task_count
from tagstream.sources.concat import concatenate
from tagstream.sources.storage import Folder
from tagstream.sources.workspace import OwnedFolder, materialize

TAG_END = "</tag>"
TAG_START_PATTERN = r"<tag(?=[ \t\r\n/>])"
COMPRESSED_NAME_PATTERN = r"\.(gz|bz2|deflate)$"

_ATTRIBUTES_PATTERN = r"""(?:[^<>"'/]++|"[^<"]*+"|'[^<']*+')*+"""
# Literal sections (CDATA, comments and processing instructions), where "<" does not start a tag.
_LITERAL_PATTERN = r"<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"
_CONTENT_PATTERN = rf"(?:[^<]++|{_LITERAL_PATTERN}|(?!{TAG_END}|{TAG_START_PATTERN})<|{TAG_START_PATTERN}{_ATTRIBUTES_PATTERN}/>)*+"
# Captures the text after "<tag" in a lookahead, so a malformed element cannot consume later ones.
# The capture is empty if no complete element starts at that position.
_ELEMENT_SUFFIX_PATTERN = rf"(?s){TAG_START_PATTERN}(?=({_ATTRIBUTES_PATTERN}(?:/>|>{_CONTENT_PATTERN}{TAG_END})|))"
_START_AFTER_LITERAL_PATTERN = (
    rf"(?s)\A(?>.*?{TAG_START_PATTERN})(?>.*?<[!?])(?>.*?{TAG_START_PATTERN})"
)

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
# Text that needs no XML decoding or normalization, in either attributes or element content.
_PLAIN_TEXT_PATTERN = r"[+-:A-Z_a-z][+-:A-Z_a-z ]*"
_QUOTED_VALUE_PATTERN = rf"""(?:"{_PLAIN_TEXT_PATTERN}"|'{_PLAIN_TEXT_PATTERN}')"""
# Restricting the first letter excludes duplicates of the parsed attribute and xmlns declarations.
_IGNORED_ATTRIBUTE_PATTERN = rf"(?: [a-su-wyz]\w*={_QUOTED_VALUE_PATTERN})?"
_PLAIN_ELEMENT_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}<tag{_IGNORED_ATTRIBUTE_PATTERN} tagno={_QUOTED_VALUE_PATTERN}>{_WHITESPACE_PATTERN}"
    rf"(?:<tagdata{_IGNORED_ATTRIBUTE_PATTERN} timestamp={_QUOTED_VALUE_PATTERN}>{_WHITESPACE_PATTERN}"
    rf"<value>{_PLAIN_TEXT_PATTERN}</value>{_WHITESPACE_PATTERN}<confidence>{_PLAIN_TEXT_PATTERN}</confidence>{_WHITESPACE_PATTERN}"
    rf"</tagdata>{_WHITESPACE_PATTERN})*\z"
)

_TAGDATA_SCHEMA = "array<struct<timestamp1: string, value: string, confidence: string>>"
PREPARSED_SCHEMA = f"plain_tagno string, plain_tagdata {_TAGDATA_SCHEMA}, piece binary"

_FRAGMENTS_PER_CHUNK = 200

_CORRUPT_RECORD_COLUMN = "_damaged text"
_PARSER_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def split_into_fragments(files: DataFrame, spread: bool = True) -> DataFrame:
    """Explode ``content`` into one row per fragment (``piece``), with at least one row per file.

    With ``spread``, the fragments of a large file are repartitioned across tasks. Those of a small
    file stay in one partition, so per-file sums still benefit from partial aggregation.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    parts = with_columns_evaluated_once(files, parts=split("content", TAG_END))
    exploded = parts.select(
        *passthrough_columns, size("parts").alias("count"), "parts"
    ).select(
        *passthrough_columns, "count", posexplode("parts").alias("position", "part")
    )
    if spread:
        chunk = floor(col("position") / _FRAGMENTS_PER_CHUNK)
        exploded = exploded.repartition(
            task_count(files.sparkSession), "file_name", chunk
        )
    closing_tag = when(col("position") < col("count") - 1, TAG_END).otherwise("")
    return exploded.select(
        *passthrough_columns, concat("part", closing_tag).alias("piece")
    )


def scan_fragments(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files of any size in parallel splits, as fragments (``piece``) and ``source`` metadata.

    The text source strips the separator and does not report whether a file ended with one. That
    matters only if no ``</tag>`` follows the file's last ``<tag``, so an initial scan identifies
    these truncated files.
    """
    paths = [paths] if isinstance(paths, str) else paths

    def read_delimited(separator: str) -> DataFrame:
        lines = spark.read.text(paths, lineSep=separator)
        return lines.select(col("_metadata").alias("source"), "value")

    file_path = col("source.file_path")
    fragment = concat("value", lit(TAG_END))
    position = struct(
        "source.file_block_start", monotonically_increasing_id().alias("row")
    )
    split_endings = (
        read_delimited("<tag")
        .select(
            file_path.alias("file"),
            position.alias("place"),
            col("value").contains(TAG_END).alias("closed"),
        )
        .groupBy("file", "place.file_block_start")
        .agg(max_by("closed", "place.row").alias("closed"))
    )
    file_endings = split_endings.groupBy("file").agg(
        max_by("closed", "file_block_start").alias("closed")
    )
    truncated_paths = [row.file for row in file_endings.filter("not closed").collect()]

    fragments = (
        read_delimited(TAG_END)
        .filter(~file_path.isin(truncated_paths))
        .select("source", fragment.alias("piece"))
    )
    if truncated_paths:
        truncated = materialize(
            read_delimited(TAG_END)
            .filter(file_path.isin(truncated_paths))
            .withColumn("place", position)
        )
        last_positions = truncated.groupBy(file_path.alias("file")).agg(
            F.max("place").alias("last")
        )
        original_text = when(col("place") < col("last"), fragment).otherwise(
            col("value")
        )
        truncated = truncated.join(broadcast(last_positions), file_path == col("file"))
        fragments = fragments.union(truncated.select("source", original_text))
    if any(re.search(COMPRESSED_NAME_PATTERN, path) for path in paths):
        # A compressed file is decompressed by one task, so repartition to parse it in parallel.
        return fragments.repartition(task_count(spark))
    return fragments


def _restore_tag_prefix(suffix: Column) -> Column:
    return when(suffix != "", concat(lit("<tag"), suffix))


def _parse_tag_xml(xml: Column) -> Column:
    return from_xml(
        xml, f"{TAG_ELEMENT_SCHEMA}, `{_CORRUPT_RECORD_COLUMN}` string", _PARSER_OPTIONS
    )


def _extract_element_suffixes(text: Column) -> Column:
    return regexp_extract_all(text, lit(_ELEMENT_SUFFIX_PATTERN), 1)


@cache
def _fragment_element_suffixes() -> Column:
    """Extract the text after each ``<tag``, except in literal sections of well-formed elements."""

    def merge_suffix(acc: Column, suffix: Column) -> Column:
        def append_suffixes(suffixes: Column, skip_count: Column) -> Column:
            return struct(
                concat(acc["rests"], suffixes).alias("rests"), skip_count.alias("skip")
            )

        without_literals = regexp_replace(suffix, f"(?s){_LITERAL_PATTERN}", "")
        return (
            when(acc["skip"] > 0, append_suffixes(array(), acc["skip"] - 1))
            .when(
                _parse_tag_xml(_restore_tag_prefix(suffix))[
                    _CORRUPT_RECORD_COLUMN
                ].isNull(),
                append_suffixes(
                    array_prepend(_extract_element_suffixes(without_literals), suffix),
                    regexp_count(suffix, lit(TAG_START_PATTERN)),
                ),
            )
            .otherwise(acc)
        )

    fragment = col("piece")
    initial_acc = struct(
        array().cast("array<string>").alias("rests"), lit(0).alias("skip")
    )
    may_have_tag_in_literal = (
        fragment.contains("<!") | fragment.contains("<?")
    ) & fragment.rlike(_START_AFTER_LITERAL_PATTERN)
    validated_suffixes = aggregate(
        _extract_element_suffixes(fragment), initial_acc, merge_suffix
    )["rests"]
    return when(may_have_tag_in_literal, validated_suffixes).otherwise(
        _extract_element_suffixes(fragment)
    )


def parse_fragments(fragments: DataFrame) -> DataFrame:
    """Parse fragments into one row per element: ``xml``, ``sound``, ``tagno`` and ``tagdata``.

    Every fragment yields one row flagged ``first_in_piece``, even if it has no complete element, so
    every file appears in the output. Malformed rows (``sound`` is false) have empty ``tagdata``.
    """
    passthrough_columns = [name for name in fragments.columns if name != "piece"]
    suffixes = fragments.select(
        *passthrough_columns,
        posexplode_outer(_fragment_element_suffixes()).alias("index", "rest"),
    )
    raw_elements = suffixes.select(
        *passthrough_columns, "index", _restore_tag_prefix(col("rest")).alias("xml")
    )
    element = _parse_tag_xml(col("xml"))
    is_well_formed = (
        col("xml").isNotNull() & col("element")[_CORRUPT_RECORD_COLUMN].isNull()
    )
    tagdata = col("element.tagdata").cast(_TAGDATA_SCHEMA)
    return with_columns_evaluated_once(raw_elements, element=element).select(
        *passthrough_columns,
        (coalesce("index", lit(0)) == 0).alias("first_in_piece"),
        "xml",
        is_well_formed.alias("sound"),
        col("element._tagno").alias("tagno"),
        coalesce(when(is_well_formed, tagdata), array()).alias("tagdata"),
    )


def _extract_plain_fields(elements: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Extract ``tagno`` and ``tagdata`` from plain elements.

    Splitting an element on "<" yields two leading tokens followed by six per reading.
    """
    token_lists = pc.split_pattern(elements, "<")
    tokens = token_lists.flatten()
    token_offsets = token_lists.offsets.to_numpy()
    reading_offsets = (token_offsets - 2 * np.arange(len(token_offsets))) // 6
    element_indices = np.repeat(np.arange(len(elements)), np.diff(reading_offsets))
    reading_starts = 2 * (element_indices + 1) + 6 * np.arange(len(element_indices))

    def extract_attribute(indices: np.ndarray) -> pa.Array:
        tags = pc.replace_substring(tokens.take(indices), "'", '"').cast(pa.string())
        return pc.list_element(
            pc.split_pattern(tags, '"', max_splits=2, reverse=True), 1
        )

    def extract_text(indices: np.ndarray, name: str) -> pa.Array:
        return pc.binary_replace_slice(tokens.take(indices), 0, len(name) + 1, "").cast(
            pa.string()
        )

    fields = [
        extract_attribute(reading_starts),
        extract_text(reading_starts + 1, "value"),
        extract_text(reading_starts + 3, "confidence"),
    ]
    tagdata = pa.StructArray.from_arrays(fields, ["timestamp1", "value", "confidence"])
    return extract_attribute(token_offsets[:-1] + 1), pa.ListArray.from_arrays(
        reading_offsets, tagdata
    )


def preparse_fragments(
    files: pa.RecordBatch, contents: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Split file bytes into one row per fragment, with the file's columns and ``PREPARSED_SCHEMA``.

    Plain elements are parsed here; the rest is left in ``piece`` for ``parse_preparsed_fragments``.
    """
    parts_by_file = pc.split_pattern(contents, TAG_END)
    parts = parts_by_file.flatten()
    file_indices = pc.list_parent_indices(parts_by_file)
    is_closed = np.ones(len(parts), bool)
    is_closed[parts_by_file.offsets.to_numpy()[1:] - 1] = False
    is_plain = is_closed & pc.match_substring_regex(
        parts, _PLAIN_ELEMENT_PATTERN
    ).to_numpy(zero_copy_only=False)

    tagno, tagdata = _extract_plain_fields(parts.filter(is_plain))
    closing_tags = pc.if_else(is_closed[~is_plain], TAG_END.encode(), b"")
    fragments = pc.binary_join_element_wise(parts.filter(~is_plain), closing_tags, b"")
    null_fields = [pa.nulls(len(fragments), field.type) for field in (tagno, tagdata)]
    column_names = [*files.schema.names, "plain_tagno", "plain_tagdata", "piece"]
    for mask, columns in (
        (is_plain, [tagno, tagdata, pa.nulls(len(tagno), pa.binary())]),
        (~is_plain, [*null_fields, fragments]),
    ):
        if mask.any():
            yield pa.record_batch(
                [*files.take(file_indices.filter(mask)).columns, *columns], column_names
            )


def parse_preparsed_fragments(preparsed: DataFrame) -> DataFrame:
    """Return ``tagno`` and ``tagdata`` per element of ``preparse_fragments``, keeping all files."""
    parsed = parse_fragments(preparsed.withColumn("piece", col("piece").cast("string")))
    passthrough_columns = preparsed.drop(
        "plain_tagno", "plain_tagdata", "piece"
    ).columns
    fields = (
        coalesce(f"plain_{name}", name).alias(name) for name in ("tagno", "tagdata")
    )
    return parsed.select(*passthrough_columns, *fields)


def sound_elements(fragments: DataFrame) -> DataFrame:
    """Return the complete, well-formed elements, including those without readings."""
    return parse_fragments(fragments).filter("sound").drop("first_in_piece", "sound")


def flatten(elements: DataFrame) -> DataFrame:
    """Explode to one row per reading: ``tagno``, ``timestamp1``, ``value`` and ``confidence``."""
    readings = elements.select("*", inline("tagdata"))
    return readings.drop("first_in_piece", "xml", "sound", "tagdata")


def parse_file_readings(files: DataFrame) -> DataFrame:
    """Parse readings from the ``content`` column, preserving the other file columns."""
    return flatten(parse_fragments(split_into_fragments(files)))


def write_export(elements: DataFrame, output_dir: str, file_name: str) -> str:
    """Write the elements' ``xml`` under one root into a single new file and return its path."""
    spark = elements.sparkSession
    target = Folder(spark, output_dir)
    staging = OwnedFolder(spark, output_dir, "_export")
    try:
        elements.select("xml").write.text(staging / "parts")
        parts_folder = Folder(spark, staging / "parts")
        part_files = parts_folder.data_files()
        parts_folder.write_text(
            "head", '<?xml version="1.0" encoding="UTF-8"?>\n<tags>\n'
        )
        parts_folder.write_text("tail", "</tags>\n")
        concatenate(spark, parts_folder, ["head", *part_files, "tail"], "whole")
        target.move(target.relative(parts_folder / "whole"), file_name)
    finally:
        staging.discard()
    return target / file_name
