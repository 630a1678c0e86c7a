"""Tag mapping operators: tag name lookups, mapping edits and configuration table validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lead,
    least,
    lit,
    size,
    struct,
    translate,
    when,
)

from tagstream.functions.clock import MINUTE, instant, next_batch_time, get_time_range
from tagstream.functions.names import to_column_name
from tagstream.operators.joins import Dimension, join_dimension
from tagstream.operators.readings import named
from tagstream.schemas import WINDOW_CLASSES
from tagstream.sources.workspace import materialize


def _prepare_mapping_join(
    mapping: DataFrame | Dimension,
) -> tuple[Dimension, list[str]]:
    """Return the mapping with ``tagid`` renamed to ``tagno``, and the join keys for readings."""
    dimension = Dimension.of(mapping).reduced(
        lambda df: df.withColumnRenamed("tagid", "tagno")
    )
    return dimension, [
        key
        for key in ("tagno", "batch_time", "named_at")
        if key in dimension.rows.columns
    ]


def attach_names(
    readings: DataFrame, mapping: DataFrame | Dimension, stored: bool = False
) -> DataFrame:
    """Inner join readings to the mapping on ``tagno``, returning one row per match.

    A mapping from ``mapping_as_of`` is also joined on its time column. Set ``stored`` when the
    readings come from a table and can be scanned twice without being parsed again.
    """
    dimension, join_keys = _prepare_mapping_join(mapping)
    return join_dimension(readings, dimension, join_keys, costly=not stored)


def filter_by_reading_ids(table: DataFrame, readings: DataFrame) -> DataFrame:
    """Keep rows whose ``tagid`` matches a reading's ``tagno``, without broadcasting either side."""
    reading_ids = readings.select(col("tagno").alias("tagid")).distinct()
    return table.join(reading_ids.hint("merge"), "tagid", "semi")


def count_mapped(
    reading_counts: DataFrame, mapping: DataFrame | Dimension, *group_cols: str
) -> DataFrame:
    """Sum the per-``tagno`` counts in the ``readings`` column, grouped by ``group_cols``.

    Also reports how many readings ``attach_names`` would drop (``unmapped``) and how many rows it
    would return (``named_rows``).
    """
    dimension, join_keys = _prepare_mapping_join(mapping)
    joined = join_dimension(
        reading_counts,
        dimension.reduced(lambda df: df.groupBy(*join_keys).count()),
        join_keys,
        "left",
    )
    reading_count = col("readings")
    match_count = coalesce("count", lit(0))
    return joined.groupBy(*group_cols).agg(
        F.sum(reading_count).alias("readings"),
        F.sum(when(match_count == 0, reading_count).otherwise(0)).alias("unmapped"),
        F.sum(reading_count * match_count).alias("named_rows"),
    )


def filter_listed_tags(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Keep rows whose ``tagname`` is in ``allowlist``, for lists too long to inline in a job."""
    return join_dimension(
        df, allowlist.select("tagname").distinct(), ["tagname"], "semi"
    )


def summarize_unmapped_tags(elements: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the dropped reading count, file count and arrival time range per unmapped id."""
    reading_counts = elements.select(
        "tagno", "file_name", "arrived_at", size("tagdata").alias("readings")
    )
    mapped_ids = mapping.select(col("tagid").alias("tagno")).distinct()
    return (
        join_dimension(
            reading_counts.filter(col("readings") > 0),
            mapped_ids,
            ["tagno"],
            "anti",
            costly=True,
        )
        .groupBy("tagno")
        .agg(
            F.sum("readings").alias("readings"),
            count_distinct("file_name").alias("files"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def _get_latest_edits(edits: DataFrame, *group_cols: Column | str) -> DataFrame:
    latest_edit = F.max(struct("edited_at", "edit_id", "tagname")).alias("winner")
    latest_per_group = edits.groupBy(*group_cols).agg(latest_edit)
    return latest_per_group.select("*", "winner.tagname", "winner.edited_at").drop(
        "winner"
    )


def apply_edits(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest edit for each id, replacing all of its rows. A null name deletes the id."""
    latest_edits = _get_latest_edits(edits, "tagid")
    unedited = join_dimension(mapping, latest_edits.select("tagid"), ["tagid"], "anti")
    return unedited.unionByName(named(latest_edits), allowMissingColumns=True)


def build_mapping_history(
    mapping: DataFrame, edits: DataFrame, batch_seconds: int = MINUTE
) -> DataFrame:
    """Build the SCD Type 2 history of the mapping.

    Each version applies to batch times in ``[valid_from, valid_to)``, where null means unbounded.
    An id has at most one version per batch, however often it is edited.
    """
    valid_from = next_batch_time("edited_at", batch_seconds).alias("valid_from")
    versions = _get_latest_edits(edits, "tagid", valid_from)
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("tagid").orderBy("valid_from")
    )
    edited = named(
        versions.select(
            "tagid", "tagname", "valid_from", next_valid_from.alias("valid_to")
        )
    )
    first_edits = edits.groupBy("tagid").agg(
        next_batch_time(F.min("edited_at"), batch_seconds).alias("valid_to")
    )
    original = join_dimension(
        mapping.select("tagid", "tagname"), first_edits, ["tagid"], "left"
    )
    return edited.unionByName(original, allowMissingColumns=True)


def with_mapping_lookup_time(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``named_at``, a lookup time that resolves to the same tag names as ``batch_time``.

    Ids whose names do not change use the first batch time for all readings, so ``mapping_as_of``
    on this column produces per-batch rows only for edited ids.
    """
    first_batch_time, last_batch_time = map(
        instant, get_time_range(readings, col("batch_time"))
    )
    changed_at = explode(array("valid_from", "valid_to")).alias("at")
    changes = history.select(col("tagid").alias("tagno"), changed_at)
    changes_in_range = changes.filter(
        (col("at") > first_batch_time) & (col("at") <= last_batch_time)
    )
    change_bounds = changes_in_range.groupBy("tagno").agg(
        F.min("at").alias("first_change"), F.max("at").alias("last_change")
    )
    has_changed = col("batch_time") >= col("first_change")
    named_at = when(has_changed, least("batch_time", "last_change")).otherwise(
        first_batch_time
    )
    joined = join_dimension(readings, change_bounds, ["tagno"], "left")
    return joined.select(*readings.columns, named_at.alias("named_at"))


def mapping_as_of(
    history: DataFrame, readings: DataFrame, time_col: str = "batch_time"
) -> DataFrame:
    """Return the mapping rows valid for each distinct ``tagno`` and ``time_col`` in the readings.

    ``history`` comes from ``build_mapping_history``. The point-in-time lookup runs once per id and
    batch rather than once per reading.
    """
    lookup_keys = readings.select(col("tagno").alias("tagid"), time_col).distinct()
    has_started = col("valid_from").isNull() | (col("valid_from") <= col(time_col))
    not_expired = col("valid_to").isNull() | (col(time_col) < col("valid_to"))
    versions = join_dimension(history, lookup_keys, ["tagid"])
    return versions.filter(has_started & not_expired).select(
        "tagid", time_col, "tagname"
    )


def recover_unmapped(
    elements: DataFrame, mapping: DataFrame, edits: DataFrame
) -> DataFrame:
    """Recover elements whose id was unmapped at their ``batch_time`` but has since been mapped.

    Each element gets the id's current name, and its ``batch_time`` becomes the first batch in which
    that name is valid, so snapshots from before the edit are unaffected. The original batch time is
    kept as ``dropped_at``.
    """
    current_names = named(_get_latest_edits(edits, "tagid"))
    candidates = materialize(attach_names(elements, current_names))
    mapped_at_batch = mapping_as_of(
        build_mapping_history(mapping, edits), candidates
    ).drop("tagname")
    dropped = join_dimension(
        candidates,
        *_prepare_mapping_join(materialize(mapped_at_batch.distinct())),
        "anti"
    )
    return (
        dropped.withColumnRenamed("batch_time", "dropped_at")
        .withColumn("batch_time", next_batch_time("edited_at"))
        .drop("edited_at")
    )


def _unpivot_problem_counts(
    counts: DataFrame, subject_col: str, **problems: Column
) -> DataFrame:
    wide_df = counts.select(
        col(subject_col).alias("subject"),
        *(count.alias(name) for name, count in problems.items())
    )
    long_df = wide_df.unpivot("subject", list(problems), "problem", "n")
    return long_df.filter(col("n") > 0).select("problem", "subject", "n")


def _count_if_multiple(column: str) -> Column:
    return when(col(column) > 1, col(column))


def find_configuration_problems(
    mapping: DataFrame, description: DataFrame
) -> DataFrame:
    """Find mapping and description entries that would drop, duplicate or combine tag readings."""
    pair_counts = mapping.groupBy("tagid", "tagname").count()
    id_counts = pair_counts.groupBy("tagid").agg(
        F.sum("count").alias("mapping_rows"),
        F.count("tagname").alias("names"),
        F.sum(when(col("tagname").isNull(), col("count"))).alias("null_names"),
        F.sum(col("count") - 1).alias("repeats"),
    )
    has_id = col("tagid").isNotNull()
    id_problems = _unpivot_problem_counts(
        id_counts,
        "tagid",
        several_names=when(has_id, _count_if_multiple("names")),
        null_name=when(has_id, col("null_names")),
        repeated_mapping=when(has_id, col("repeats")),
        null_id=when(~has_id, col("mapping_rows")),
    )

    mapping_counts = pair_counts.groupBy("tagname").agg(
        F.sum("count").alias("mapping_rows"), F.count("tagid").alias("ids")
    )
    supported_window = when(col("windowsec").isin(*WINDOW_CLASSES), col("windowsec"))
    description_counts = description.groupBy("tagname").agg(
        F.count("*").alias("description_rows"),
        count_distinct(supported_window).alias("windows"),
        count_if(supported_window.isNull()).alias("unsupported"),
    )
    name_problems = _unpivot_problem_counts(
        named(mapping_counts).join(named(description_counts), "tagname", "full"),
        "tagname",
        several_ids=_count_if_multiple("ids"),
        no_description=when(col("description_rows").isNull(), col("mapping_rows")),
        no_mapping=when(col("mapping_rows").isNull(), col("description_rows")),
        several_windows=_count_if_multiple("windows"),
        unsupported_window=col("unsupported"),
    )
    return id_problems.unionByName(name_problems)


def find_name_collisions(mapping: DataFrame) -> DataFrame:
    """Find tag names that normalize to the same wide-table column name."""
    tag_names = named(mapping).select("tagname").distinct()
    tag_names = tag_names.withColumn("undotted", translate("tagname", ".", "_"))
    variants = tag_names.groupBy("undotted").agg(F.count("*").alias("same_case"))
    variants = variants.withColumn("column_name", to_column_name("undotted"))
    name_counts = variants.groupBy("column_name").agg(F.sum("same_case").alias("names"))
    collisions = variants.join(name_counts.filter(col("names") > 1), "column_name")
    return tag_names.join(collisions, "undotted").select(
        "tagname", "column_name", "names", (col("same_case") == 1).alias("case_only")
    )
