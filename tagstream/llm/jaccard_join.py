"""Exact Jaccard similarity join on the word shingles of documents.

Pivots partition a region of documents into Voronoi cells, the triangle inequality determines which
documents must be replicated across a boundary, and the cells are joined recursively (Jacox and
Samet, 2008; Silva and Reed, 2012). Spark splits cells until each fits in one task, which continues
splitting locally. The rules for both stages are in ``voronoi``.

Pivot partitioning doesn't work on the full corpus: unrelated texts are at distance 1 from every
pivot, so they would all fall in every boundary window. Initial regions are instead built around
hub documents by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), which is also lossless.

Documents with identical shingle sets share one ``node``. Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagstream.llm.arrays import (
    to_list_array,
    to_struct_array,
    mix,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)
from tagstream.llm.frames import (
    attach_results,
    join_results,
    with_join_hint,
    row_key,
    materialize_and_free_shuffle,
    make_text_udf,
)
from tagstream.llm.tokens import word_hashes
from tagstream.llm.voronoi import (
    PIVOT_SAMPLE_SIZE,
    MAX_CELL_SIZE_RATIO,
    JoinRules,
    join_region,
    split_region_chunk,
)
from tagstream.operators.components import connected_components
from tagstream.operators.joins import join_dimension, salted_join

_SLICE_BYTES = 512 * 1024
# Task load is measured in sets of up to this many shingles. A task always accepts a few of any size.
_SHINGLES_PER_SET = 1024
_FEWEST_SETS = 8
# Shingle sampling rate, as a multiple of the fraction that must be unique for a set to be pruned.
_SAMPLE_MARGIN = 1.6

# Exclusion mask bits. Two members of a region are not compared if their masks share a bit.
_LOOSE, _MET, _LEFT, _RIGHT = 1, 2, 4, 8
_SPLIT_BITS = range(4, 44, 2)
_MEMBER = "node long, copies long, draw double, load double, earlier array<long>, shingles array<long>"
_MEMBER_COLUMNS = [field.split()[0] for field in _MEMBER.split(", ")]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes (flattened) and the count per text."""
    words, word_counts = word_hashes(texts)
    sizes = np.where(word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0)
    starts = concat_ranges(counts_to_offsets(word_counts)[:-1], sizes)
    lengths = np.repeat(word_counts, sizes)
    hashes = words[starts]
    for position in range(1, shingle_words):
        hashes = mix(hashes) + words.take(starts + position, mode="clip") * (
            position < lengths
        )
    offsets = counts_to_offsets(sizes)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][sizes > 0]] = True
    return hashes[is_first], segment_sums(is_first.astype(np.int64), sizes)


def _shingles(shingle_words: int) -> Callable[[str], Column]:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, sizes = _shingle_sets(texts, shingle_words)
        return to_list_array(hashes.view(np.int64), sizes)

    return make_text_udf(compute_shingles, "array<long>", _SLICE_BYTES)


def _make_sketch_udf(shingle_words: int, rules: JoinRules) -> Callable[[str], Column]:
    """Build a UDF returning each shingle set's size, digest and consistent low-hash sample."""
    max_hash = min(int(_SAMPLE_MARGIN * rules.radius * 2**64), 2**64 - 1)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, sizes = _shingle_sets(texts, shingle_words)
        shingle_sets = np.split(hashes, np.cumsum(sizes)[:-1])
        is_sampled = hashes <= max_hash
        return to_struct_array(
            size=sizes,
            digest=pa.array(
                [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ]
            ),
            sample=to_list_array(
                hashes[is_sampled].view(np.int64),
                segment_sums(is_sampled.astype(np.int64), sizes),
            ),
        )

    return make_text_udf(
        compute_sketches, "size long, digest binary, sample array<long>", _SLICE_BYTES
    )


def _shingle_frequencies(node_shingles: DataFrame) -> DataFrame:
    """Count the nodes containing each ``shingle`` and pick the smallest node id as its hub."""
    return node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("hub")
    )


def _filter_candidate_nodes(
    nodes: DataFrame, sketches: DataFrame, rules: JoinRules
) -> DataFrame:
    """Prune nodes that have too many unique shingles to match any other node.

    This removes most of a corpus. The unique count in a node's sample is a lower bound on the
    true count, so sampling never causes a false negative.
    """
    samples = sketches.join(nodes.select("key", "node"), "key")
    node_shingles = samples.select("node", explode("sample").alias("shingle"))
    unique_counts = (
        _shingle_frequencies(node_shingles)
        .filter(col("holders") == 1)
        .groupBy(col("hub").alias("node"))
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    return nodes.join(unique_counts, "node", "left").filter(
        rules.reaches(max_overlap, col("size"))
    )


def _assign_initial_regions(shingle_sets: DataFrame, rules: JoinRules) -> DataFrame:
    """Assign each node to the hub ``region`` of each of its rarest shingles (prefix filtering).

    With shingles ordered by ascending frequency, the first one shared by two similar sets must
    leave room for the rest of their intersection, so both sets are assigned to its hub.
    Boilerplate shingles sort last and generate no candidate pairs.
    """
    node_shingles = shingle_sets.select(
        "node", size("shingles").cast("long").alias("size"), explode("shingles")
    )
    node_shingles = node_shingles.withColumnRenamed("col", "shingle")
    shared_shingles = materialize_and_free_shuffle(
        _shingle_frequencies(node_shingles).filter(col("holders") > 1)
    )
    hub_counts = (
        join_dimension(node_shingles, shared_shingles, ["shingle"])
        .groupBy("node", "size", "holders", "hub")
        .count()
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), desc("hub"))
    hubs = (
        hub_counts.withColumn("rest", F.sum("count").over(frequency_window))
        .filter(rules.reaches(col("rest"), col("size")))
        .groupBy("node", "size")
        .agg(
            sort_array(collect_set("hub")).alias("hubs"), F.max("rest").alias("shared")
        )
    )
    # A loose set has too many unique shingles to match another loose set.
    is_loose = ~rules.reaches(col("shared"), 2 * col("size") - col("shared"))
    assignments = materialize_and_free_shuffle(
        hubs.select("*", posexplode("hubs").alias("visit", "hub")).select(
            "node",
            "hub",
            F.slice("hubs", 1, col("visit")).alias("earlier"),
            is_loose.alias("loose"),
            when(col("visit") > 0, col("hubs")[0]).alias("origin"),
        )
    )
    # A large cluster may share several hubs. A mask bit skips its comparisons at all but the first.
    origin_counts = (
        assignments.groupBy("hub", "origin").count().filter(col("origin").isNotNull())
    )
    top_origin = F.max(struct("count", "origin"))["origin"].alias("commonest")
    assignments = join_dimension(
        assignments,
        materialize_and_free_shuffle(origin_counts.groupBy("hub").agg(top_origin)),
        ["hub"],
        "left",
    )
    already_compared = coalesce(col("origin") == col("commonest"), lit(False))
    mask = col("loose").cast("long") * _LOOSE + already_compared.cast("long") * _MET
    region = col("hub").cast("string").alias("region")
    return assignments.select(region, "node", "earlier", mask.alias("mask"))


def _split_regions(members: DataFrame, rules: JoinRules, split_bit: int) -> DataFrame:
    """Partition large regions into Voronoi cells, processing them in task-sized chunks."""
    num_chunks = ceil("region_load")
    sample_rank = row_number().over(
        Window.partitionBy("region").orderBy("draw", "node")
    )
    pivot_sample = members.withColumn("place", sample_rank).filter(
        col("place") <= PIVOT_SAMPLE_SIZE
    )
    columns = "region", "region_load", *_MEMBER_COLUMNS, "mask"
    chunk_id = pmod(xxhash64("node"), num_chunks).alias("share")
    all_chunk_ids = explode(sequence(lit(0), num_chunks - 1))
    chunked = members.select(*columns, chunk_id, lit(False).alias("sampled"))
    chunked = chunked.union(pivot_sample.select(*columns, all_chunk_ids, lit(True)))
    cells = chunked.groupBy("region", "share").applyInArrow(
        lambda chunk: split_region_chunk(chunk, rules, split_bit),
        f"region string, region_load double, {_MEMBER}, mask long, pivot long, core boolean",
    )
    cells = cells.withColumnRenamed("region_load", "parent_load")
    return cells.withColumn("region", concat_ws("/", "region", "pivot"))


def _core_links(cells: DataFrame) -> DataFrame:
    core_members = cells.filter("core").select("region", "node", "copies")
    core_totals = core_members.groupBy("region").agg(
        F.min("node").alias("first"), F.sum("copies").alias("total")
    )
    link_count = col("total") - col("copies")
    return join_dimension(
        core_members, materialize_and_free_shuffle(core_totals), ["region"]
    ).select("node", "first", link_count)


def _tiles(members: DataFrame) -> DataFrame:
    """Split large regions that pivots can't shrink into blocks, and pair the blocks to compare.

    Members of a block share one mask, so two blocks of core or replicated members are never paired.
    """
    block_counts = materialize_and_free_shuffle(
        members.groupBy("region", "mask").agg(ceil(F.sum("load")).alias("blocks"))
    )
    other_block_counts = block_counts.toDF("region", "other_mask", "other_blocks")
    paired = join_dimension(
        join_dimension(members, block_counts, ["region", "mask"]),
        other_block_counts,
        ["region"],
    )
    paired = paired.filter(col("mask").bitwiseAND(col("other_mask")) == 0)
    paired = paired.withColumn(
        "other", explode(sequence(lit(0), col("other_blocks") - 1))
    )
    block_id = concat_ws(".", "mask", pmod(xxhash64("node"), "blocks"))
    other_block_id = concat_ws(".", "other_mask", "other")
    side_bit = (
        when(block_id < other_block_id, _LEFT)
        .when(block_id > other_block_id, _RIGHT)
        .otherwise(0)
    )
    tile_id = concat_ws(
        " ",
        "region",
        least(block_id, other_block_id),
        greatest(block_id, other_block_id),
    )
    return paired.withColumns({"region": tile_id, "mask": col("mask") + side_bit})


def _join_regions(members: DataFrame, rules: JoinRules) -> DataFrame:
    """Self-join each region, returning ``node``, a connected ``other`` and a ``links`` subtotal."""
    members = members.withColumn("parent_load", lit(float("inf")))
    leaves, core_edges = [], []
    for split_bit in _SPLIT_BITS:
        load = F.sum("load")
        can_split = (load <= MAX_CELL_SIZE_RATIO * F.min("parent_load")) & lit(
            split_bit < _SPLIT_BITS[-1]
        )
        step = when(load <= 1, "join").when(can_split, "split").otherwise("tile")
        needs_comparison = (count("*") > 1) & (bit_and("mask") == 0)
        regions = members.groupBy("region").agg(
            load.alias("region_load"), when(needs_comparison, step).alias("step")
        )
        regions = materialize_and_free_shuffle(regions.dropna())
        steps = {row.step for row in regions.select("step").distinct().collect()}
        members = join_dimension(members, regions, ["region"])
        leaves.append(members.filter("step = 'join'"))
        if "tile" in steps:
            leaves.append(_tiles(members.filter("step = 'tile'")))
        if "split" not in steps:
            break
        members = materialize_and_free_shuffle(
            _split_regions(members.filter("step = 'split'"), rules, split_bit)
        )
        core_edges.append(_core_links(members))

    columns = ["region", "mask", *_MEMBER_COLUMNS]
    leaf_members = reduce(DataFrame.union, (leaf.select(columns) for leaf in leaves))
    leaf_edges = leaf_members.groupBy("region").applyInArrow(
        lambda region: join_region(region, rules), "node long, other long, links long"
    )
    return materialize_and_free_shuffle(reduce(DataFrame.union, core_edges, leaf_edges))


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    sets_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Return (``key``, ``size``, ``digest``) per row, and the component of each matched digest."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rules = JoinRules(Fraction(threshold).limit_denominator(10**6), count_links)
    texts = docs.select(row_key(), "text")
    sketched = texts.select(
        "key", _make_sketch_udf(shingle_words, rules)("text").alias("sketch")
    )
    sketches = materialize_and_free_shuffle(sketched.select("key", "sketch.*"))
    nodes = materialize_and_free_shuffle(
        sketches.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("key").alias("key"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    candidates = materialize_and_free_shuffle(
        _filter_candidate_nodes(nodes, sketches, rules).select(
            "key", "node", "size", "copies"
        )
    )
    candidate_texts = join_results(texts, candidates, "key").dropDuplicates(["node"])
    load = greatest(col("size") / _SHINGLES_PER_SET, lit(1)) / sets_per_task
    # A heavily duplicated text is likely the source of its near-duplicates, so prefer it as a pivot.
    sampling_key = F.abs(col("key.text_hash").cast("double")) / col("copies")
    shingle_sets = materialize_and_free_shuffle(
        candidate_texts.select(
            "node",
            "copies",
            sampling_key.alias("draw"),
            least(load, lit(1 / _FEWEST_SETS)).alias("load"),
            _shingles(shingle_words)("text").alias("shingles"),
        )
    )
    edges = _join_regions(
        shingle_sets.join(
            with_join_hint(
                materialize_and_free_shuffle(
                    _assign_initial_regions(shingle_sets, rules)
                )
            ),
            "node",
        ),
        rules,
    )

    components = connected_components(edges.select("node", "other"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    matched_nodes = materialize_and_free_shuffle(
        nodes.join(link_counts.join(components, "node"), "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    canonical_keys = materialize_and_free_shuffle(
        matched_nodes.groupBy("component").agg(F.min("key").alias("first"))
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    clusters = salted_join(matched_nodes, canonical_keys, ["component"]).select(
        "digest", "first", n_links
    )
    return sketches.drop("sample"), materialize_and_free_shuffle(clusters)


def similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_task: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles of ``shingle_words`` words; a shorter text forms one shingle. Two documents
    are linked if their Jaccard similarity is at least ``threshold``. ``n_links`` counts the other
    rows linked to a row, and ``component_id`` is the smallest id in its connected component.

    Null or blank texts have no shingles or links. Duplicate rows and ids count as separate
    documents. ``component_id`` is null only if every id in the component is null. Long texts are
    not truncated, empty input produces empty output, and other columns are ignored.
    ``sets_per_task`` limits memory per task and does not affect the result.
    """
    sketches, clusters = _similarity_join(
        docs, shingle_words, threshold, True, sets_per_task
    )
    return salted_join(sketches, clusters, ["digest"], "left").select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        coalesce("first", "key")["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_task: int = 512,
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each ``similar_documents`` component.

    Links are not counted, so a cluster of any size around a pivot needs only one comparison per
    member. Ties on id are broken by text hash, and only one copy of a duplicate row is kept.
    Rows with null or blank text are always kept. All columns are preserved.
    """
    sketches, clusters = _similarity_join(
        docs, shingle_words, threshold, False, sets_per_task
    )
    key_counts = (
        salted_join(sketches, clusters, ["digest"]).groupBy("key", "first").count()
    )
    duplicate_keys = materialize_and_free_shuffle(
        key_counts.filter((col("key") != col("first")) | (col("count") > 1))
    )
    repeated_canonical_keys = duplicate_keys.filter(col("key") == col("first")).select(
        "key"
    )
    canonical_copies = join_results(
        docs.select(row_key(), struct("*").alias("row")), repeated_canonical_keys, "key"
    )
    unique_docs = attach_results(docs, row_key(), duplicate_keys.select("key"), "anti")
    return unique_docs.union(canonical_copies.dropDuplicates(["key"]).select("row.*"))
