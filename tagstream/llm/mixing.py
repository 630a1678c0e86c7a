"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in shuffled order. A document's virtual finish time is its
queue's cumulative word count through that document, divided by the source's target. Sorting by
finish time interleaves the sources, so any contiguous range approximates the target proportions and
the mix can be truncated at the budget. Uses only built-in Spark functions, on a few numeric values
per document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tagstream.llm.frames import (
    attach_results,
    with_join_hint,
    row_key,
    materialize_and_free_shuffle,
)
from tagstream.operators.joins import join_dimension
from tagstream.session import task_count

_WORD = r"[^\x20\x09-\x0D]+"


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("queue")


def running_sum(
    df: DataFrame, value_col: str, order_by: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Add ``so_far``, the cumulative sum of ``value_col`` within each ``per`` group.

    The input must be materialized and uniquely ordered. Rows are range-partitioned so that a large
    group is summed by many tasks. Each partition is then offset by the totals of preceding ones.
    """
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *per, *order_by)
    with_partition_id = materialize_and_free_shuffle(
        partitioned.withColumn("slice", spark_partition_id())
    )
    totals = with_partition_id.groupBy(*per, "slice").agg(
        F.sum(value_col).alias("total")
    )
    offset = F.sum("total").over(Window.partitionBy(*per).orderBy("slice")) - col(
        "total"
    )
    offsets = materialize_and_free_shuffle(
        totals.select(*per, "slice", offset.alias("before"))
    )
    window = Window.partitionBy(*per, "slice").orderBy(*order_by)
    local_sum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = with_partition_id.withColumn("so_far", local_sum).join(
        with_join_hint(offsets), [*per, "slice"]
    )
    return summed.select(*df.columns, (col("so_far") + col("before")).alias("so_far"))


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity."""
    capacity = col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= capacity
        num_capped, capped_words, uncapped_weight = (
            sources.filter(col("weight") > 0)
            .agg(
                count_if(is_capped),
                F.sum(when(is_capped, capacity)),
                F.sum(when(~is_capped, col("weight"))),
            )
            .first()
        )
        if num_capped == prev_num_capped or uncapped_weight is None:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            )
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / float(uncapped_weight)
        )
        prev_num_capped = num_capped


@dataclass(frozen=True)
class Mix:
    """A materialized mix plan: ``documents`` (sizes), ``sources`` (targets) and ``schedule``."""

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Report each corpus row's word count, its source's size and target, and words sampled."""
        use_counts = self.schedule.groupBy("key").agg(count("*").alias("uses"))
        df = join_dimension(self.documents, self.sources, ["queue"]).join(
            use_counts, "key", "left"
        )
        df = df.withColumn("copy", explode(sequence(lit(1), "copies")))
        sampled_words = (coalesce("uses", lit(0)) * col("size")).alias("taken")
        return df.select(
            "key.doc_id", "size", "source_size", "target", sampled_words, "key.source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the documents in mix order, with one row per scheduled occurrence.

        Adds or replaces ``epoch`` and ``position``, the number of preceding words in the mix.
        """
        return attach_results(docs, row_key("source"), self.schedule, "inner").orderBy(
            "position"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Schedule ``budget`` words (default: the corpus size) by ``source`` and ``weight``.

    Each source is used for at most ``max_epochs`` epochs, reshuffled each time. The mix never
    exceeds the budget, and meets each source's target to within one of its documents. It depends
    only on the input rows and ``seed``; ties are broken by source, then by id.

    Words are split on ASCII whitespace. Null and blank texts have size 0 and are never sampled, and
    long texts are never truncated. Null is a valid source, and sources without a positive weight
    are excluded. Duplicate rows are all counted, and are sampled together. Empty input gives an
    empty mix, and other columns are ignored.
    """
    size = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long").alias("size")
    doc_sizes = docs.select(row_key("source"), _source_join_key(), size)
    documents = materialize_and_free_shuffle(
        doc_sizes.groupBy("key", "queue", "size").agg(count("*").alias("copies"))
    )
    word_count = (col("size") * col("copies")).alias("words")

    # Decimal sums are order-independent, which keeps reruns deterministic.
    weight = F.sum(greatest("weight", lit(0)).cast("decimal(28, 12)")).alias("weight")
    source_sizes = documents.groupBy("queue").agg(
        F.sum(word_count).alias("source_size")
    )
    sources = source_sizes.join(
        weights.groupBy(_source_join_key()).agg(weight), "queue", "left"
    )
    sources = materialize_and_free_shuffle(sources.fillna(0, "weight"))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = _allocate_budget(sources, budget, max_epochs)

    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    doc_epochs = join_dimension(
        documents.filter("size > 0"), sources.filter("target > 0"), ["queue"]
    )
    doc_epochs = doc_epochs.select(
        "key", "queue", "target", word_count, explode(epochs).alias("epoch")
    )
    doc_epochs = doc_epochs.withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    queues = running_sum(doc_epochs, "words", ["epoch", "draw", "key"], per=["queue"])
    # Truncate each queue after the document that reaches its target.
    eligible = queues.filter(col("so_far") - col("words") < col("target"))
    finish_time = (col("so_far") / col("target")).alias("finish")
    eligible = materialize_and_free_shuffle(
        eligible.select("key", "queue", "epoch", "words", finish_time)
    )

    interleaved = running_sum(eligible, "words", ["finish", "queue", "epoch", "key"])
    position = (col("so_far") - col("words")).alias("position")
    schedule = interleaved.filter(col("so_far") <= budget).select(
        "key", "epoch", position
    )
    return Mix(documents, sources, materialize_and_free_shuffle(schedule))
