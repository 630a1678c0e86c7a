"""Train a word n-gram model on a whole corpus, and score texts with it.

The model uses interpolated absolute discounting over an add-one smoothed unigram distribution. All
training n-grams are kept, in Elias-Fano tries that tasks build and memory-map (``ngram_trie``).

Each context is assigned to one shard of its order. Every word gets one slot per occurrence, and a
context is assigned one of its nearest word's slots by hashing its other words. This keeps shards
balanced and spreads very frequent words across many of them. Sharding does not affect scores.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tagstream.llm.arrays import to_struct_array, find_equal_runs, mix, segment_sums
from tagstream.llm.files import is_mounted, create_output_folder, write_arrays
from tagstream.llm.frames import (
    attach_results,
    materialize_and_free_shuffle,
    with_struct_fields,
)
from tagstream.llm.ngram_trie import (
    build_trie,
    count_paths,
    lookup_ngrams,
    merge_prefixes,
)
from tagstream.llm.parcels import (
    PARCEL,
    route_to_shards,
    first_hop_span,
    pack_shuffle_blocks,
    unpack_shuffle_blocks,
    rebalance_by_route,
)
from tagstream.llm.tokens import rebatch_texts, slice_by_bytes
from tagstream.llm.vocabulary import END, TokenStats, Vocabulary, build_vocabulary
from tagstream.session import task_count
from tagstream.sources.storage import Folder

SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_MANIFEST = "model.json"
# Bytes of text per scoring batch, large enough to amortise each shard access over many tokens.
_SCORING_BATCH_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model stored in the vocabulary's folder. ``empty`` shards have no files."""

    vocabulary: Vocabulary
    order: int
    shard_tokens: int
    empty: Sequence[int] = ()
    trie_bytes: int = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        folder = Folder(spark, path)
        manifest = json.loads(folder.read_text(_MANIFEST))
        return cls(
            Vocabulary(**manifest.pop("vocabulary") | {"uri": folder.uri}), **manifest
        )

    @property
    def shards(self) -> int:
        return (self.vocabulary.tokens // self.shard_tokens + 1) * (self.order - 1)

    def contexts(self, tokens: TokenStats) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each token's preceding word ids, nearest first, and the shard of each context.

        The end token also pads contexts that extend before the start of a text.
        """
        first_slot = np.roll(tokens.before, 1)
        slot_counts = np.maximum(np.roll(tokens.counts, 1), 1).view(np.uint64)
        word_ids = [np.roll(tokens.ids, 1)]
        shards = [first_slot // self.shard_tokens]
        hashes = np.zeros(len(slot_counts), np.uint64)
        while len(word_ids) < self.order - 1:
            word_ids.append(
                np.where(word_ids[-1] == END, END, np.roll(word_ids[-1], 1))
            )
            hashes = mix(hashes + word_ids[-1].view(np.uint64))
            shards.append(
                (first_slot + (hashes % slot_counts).view(np.int64))
                // self.shard_tokens
            )
        return word_ids, [
            shard * len(word_ids) + depth for depth, shard in enumerate(shards)
        ]

    def token_scores(
        self,
        ids: np.ndarray,
        counts: np.ndarray,
        contexts: Sequence[np.ndarray],
        shards: Sequence[np.ndarray],
    ) -> dict[str, np.ndarray]:
        """Return each token's contribution to each field of ``SCORE_SCHEMA``."""
        unigram_probs = (counts + 1) / (
            self.vocabulary.tokens + self.vocabulary.size + 1
        )
        probs = unigram_probs.copy()
        empty_shards = set(self.empty)
        for depth, shard_ids in enumerate(shards):
            sort_idx = np.argsort(
                shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
            )
            paths = [word_ids[sort_idx] for word_ids in (*contexts[: depth + 1], ids)]
            for shard, run in find_equal_runs(shard_ids[sort_idx]):
                if shard not in empty_shards:
                    trie = self.vocabulary.read_file(f"trie-{shard}")
                    discounted, backoff = lookup_ngrams(
                        trie, [word_ids[run] for word_ids in paths]
                    )
                    probs[sort_idx[run]] = discounted + backoff * probs[sort_idx[run]]
        return {
            "n_tokens": np.ones(len(ids), np.int64),
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10(unigram_probs),
            "score": np.log10(np.minimum(probs, 1)),
        }


def _merge_path_counts(chunks: Iterator[np.ndarray], buffer_limit: int) -> np.ndarray:
    """Concatenate path counts, summing duplicates whenever the buffer exceeds ``buffer_limit``."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(part.shape[1] for part in buffer) > buffer_limit:
            path_counts = np.concatenate(buffer, axis=1)
            leaf_ids = merge_prefixes(path_counts[:-1])[1]
            buffer = [np.empty((len(path_counts), leaf_ids.max() + 1), np.int64)]
            buffer[0][:, leaf_ids] = path_counts
            buffer[0][-1] = np.bincount(leaf_ids, path_counts[-1])
            buffer_limit = max(buffer_limit, 2 * buffer[0].shape[1])
    return np.concatenate(buffer, axis=1)


def train_ngram_model(
    docs: DataFrame,
    path: str,
    order: int = 3,
    discounts: Sequence[float] = (0.85, 1.4, 2.0),
    shard_tokens: int = 1_000_000,
) -> NgramModel:
    """Count all n-grams of ``text``, and write the model to a new folder on shared storage.

    Words are split on ASCII whitespace, lowercased (A-Z only) and identified by a 64-bit hash.
    Every text, even a null or empty one, gets an end token. Duplicate rows are all counted.
    ``discounts`` are subtracted from the counts of n-grams seen once, twice and more often.
    """
    if order < 2 or not all(
        0 < discount < count for count, discount in enumerate(discounts, 1)
    ):
        raise ValueError(
            "The order must be at least 2, and each discount less than its count"
        )
    folder = create_output_folder(docs.sparkSession, path)
    texts = docs.select(make_valid_utf8("text").alias("text"))
    model = NgramModel(build_vocabulary(texts, folder.uri), order, shard_tokens)
    span = first_hop_span(model.shards)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in slice_by_bytes(batch["text"]):
                tokens = model.vocabulary.tokenize(batch["text"][text_slice])
                contexts, shards = model.contexts(tokens)
                for depth, shard in enumerate(shards):
                    paths = [*contexts[: depth + 1], tokens.ids]
                    indices, counts = count_paths(paths)
                    # All orders share one shuffle, so left-pad shorter paths with zero columns.
                    padding = [np.zeros_like(counts)] * (order - len(paths))
                    columns = [
                        shard[indices],
                        *padding,
                        *(ids[indices] for ids in paths),
                        counts,
                    ]
                    yield pack_shuffle_blocks(columns, span)

    def write_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in unpack_shuffle_blocks(batches):
            unpadded = (chunk[-3 - shard % (order - 1) :] for chunk in chunks)
            *paths, counts = _merge_path_counts(unpadded, shard_tokens * 5 // 4)
            trie = build_trie(paths, counts, discounts)
            size_bytes = write_arrays(f"{model.vocabulary.uri}/trie-{shard}", trie)
            yield pa.record_batch({"shard": [shard], "size": [size_bytes]})

    blocks = route_to_shards(texts.mapInArrow(count_ngrams, PARCEL), span)
    num_partitions = max(task_count(docs.sparkSession), model.shards // 4)
    partitioned = blocks.repartition(num_partitions, "route").sortWithinPartitions(
        "route"
    )
    shard_sizes = materialize_and_free_shuffle(
        partitioned.mapInArrow(write_tries, "shard long, size long")
    ).toArrow()
    empty_shards = np.setdiff1d(
        np.arange(model.shards), shard_sizes["shard"].to_numpy()
    )
    model = replace(
        model,
        empty=empty_shards.tolist(),
        trie_bytes=int(shard_sizes["size"].to_numpy().sum()),
    )
    folder.write_text(_MANIFEST, json.dumps(asdict(model)))
    return model


def _score_map_side(docs: DataFrame, model: NgramModel) -> DataFrame:
    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = model.vocabulary.tokenize(texts)
        scores = model.token_scores(tokens.ids, tokens.counts, *model.contexts(tokens))
        return to_struct_array(
            **{name: segment_sums(scores[name], tokens.per_text) for name in scores}
        )

    @arrow_udf(SCORE_SCHEMA)
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(score_batch, rebatch_texts(batches, _SCORING_BATCH_BYTES))

    return with_struct_fields(docs, score_udf(make_valid_utf8("text")))


def _score_by_shard(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score by shuffling each token to its longest context's shard, with a 128-bit text hash."""
    span = first_hop_span(model.shards)
    depth = model.order - 1
    text = coalesce(make_valid_utf8("text"), lit(""))
    join_key = struct(
        *(xxhash64(lit(half), text).alias(half) for half in ("high", "low"))
    )

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in slice_by_bytes(batch["text"]):
                tokens = model.vocabulary.tokenize(batch["text"][text_slice])
                contexts, shards = model.contexts(tokens)
                key_columns = [
                    np.repeat(half, tokens.per_text)
                    for half in batch["key"][text_slice].flatten()
                ]
                columns = [
                    *shards[::-1],
                    *contexts,
                    tokens.ids,
                    tokens.counts,
                    *key_columns,
                ]
                is_last = np.zeros(len(tokens.ids), np.int64)
                is_last[np.cumsum(tokens.per_text) - 1] = 1
                yield pack_shuffle_blocks([*columns, is_last], span)

    def score_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in unpack_shuffle_blocks(batches):
            for chunk in chunks:
                shards, contexts, token_columns = np.split(chunk, [depth, 2 * depth])
                ids, counts, high, low, is_last = token_columns
                scores = model.token_scores(ids, counts, contexts, shards[::-1])
                yield pa.record_batch(
                    {"high": high, "low": low, "copies": is_last} | scores
                )

    lookups = docs.select(join_key.alias("key"), text.alias("text")).mapInArrow(
        build_lookups, PARCEL
    )
    token_scores = rebalance_by_route(route_to_shards(lookups, span)).mapInArrow(
        score_lookups, f"high long, low long, copies long, {SCORE_SCHEMA}"
    )
    # Duplicate texts share a key, so divide their sums by the number of copies.
    fields = token_scores.schema[3:]
    means = (
        (F.sum(f.name) / F.sum("copies")).cast(f.dataType).alias(f.name) for f in fields
    )
    text_scores = token_scores.groupBy("high", "low").agg(*means)
    results = materialize_and_free_shuffle(
        text_scores.select(struct("high", "low").alias("key"), *fields.names)
    )
    return attach_results(docs, join_key, results)


def score_texts(
    docs: DataFrame, model: NgramModel, mapped_bytes: int = 8 * 2**30
) -> DataFrame:
    """Add ``score``, the log10 probability of each full ``text`` including its end token.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the score
    under the unigram model alone. Existing columns with these names are replaced.

    If the tries total at most ``mapped_bytes`` and are on mounted storage, every task memory-maps
    them, avoiding a shuffle. Otherwise tokens are shuffled to their shards, with the same result.

    Null text is scored as empty text. Duplicate rows are preserved with equal scores, and empty
    input gives empty output. A model trained on an empty corpus gives every text probability 1.
    """
    if model.trie_bytes <= mapped_bytes and is_mounted(model.vocabulary.uri):
        return _score_map_side(docs, model)
    return _score_by_shard(docs, model)
