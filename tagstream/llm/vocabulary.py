"""Training corpus vocabulary and token counts, stored in memory-mapped shards sorted by hash."""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned

from tagstream.llm.arrays import find_equal_runs, counts_to_offsets
from tagstream.llm.files import array_reader, write_arrays
from tagstream.llm.frames import materialize_and_free_shuffle
from tagstream.llm.tokens import slice_by_bytes, word_hashes

# Hash of the end-of-text token. It sorts first, so this is also its id.
END = 0
_WORDS_PER_FILE = 1_000_000
_HASH_BATCH_BYTES = 256 * 1024
_MAX_BUFFERED_TOKENS = 4_000_000


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashed_chunks = [
        word_hashes(texts[chunk]) for chunk in slice_by_bytes(texts, _HASH_BATCH_BYTES)
    ]
    hashes, counts = map(np.concatenate, zip(*hashed_chunks))
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


class TokenStats(NamedTuple):
    """Each token's id, its training count, and the cumulative count of tokens with lower ids."""

    ids: np.ndarray
    counts: np.ndarray
    before: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary sharded by the top ``bits`` hash bits, with per-shard word and token offsets."""

    uri: str
    bits: int
    words_before: list[int]
    tokens_before: list[int]

    @property
    def size(self) -> int:
        return self.words_before[-1]

    @property
    def tokens(self) -> int:
        return self.tokens_before[-1]

    @cached_property
    def read_file(self) -> Callable[[str], dict[str, np.ndarray]]:
        """Reader for the shard files, cached for as long as a task uses this object."""
        return array_reader(self.uri)

    def __reduce__(self) -> tuple:
        return Vocabulary, astuple(self)

    def tokenize(self, texts: pa.Array) -> TokenStats:
        """Tokenize each text and append ``END``. Out-of-vocabulary words get the id ``size``."""
        hashes, tokens_per_text = _token_hashes(texts)
        encoded = pa.array(hashes).dictionary_encode()
        order = np.argsort(distinct := encoded.dictionary.to_numpy())
        stats = np.zeros((3, len(order)), np.int64)
        stats[0] = self.size
        for shard_id, run in find_equal_runs(
            distinct[order] >> np.uint64(64 - self.bits)
        ):
            if self.words_before[shard_id] < self.words_before[shard_id + 1]:
                shard = self.read_file(f"words-{shard_id}")
                query_hashes = distinct[order[run]]
                positions = np.searchsorted(shard["hashes"], query_hashes)
                in_vocab = shard["hashes"].take(positions, mode="clip") == query_hashes
                positions = positions[in_vocab]
                offsets = shard["before"]
                stats[:, order[run][in_vocab]] = (
                    self.words_before[shard_id] + positions,
                    offsets[positions + 1] - offsets[positions],
                    self.tokens_before[shard_id] + offsets[positions],
                )
        return TokenStats(
            *stats.take(encoded.indices.to_numpy(), axis=1), tokens_per_text
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []

    def flush_counts() -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        return pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    for batch in batches:
        buffer.append(_token_hashes(batch["text"])[0])
        if sum(map(len, buffer)) >= _MAX_BUFFERED_TOKENS:
            yield flush_counts()
    if buffer:
        yield flush_counts()


def build_vocabulary(texts: DataFrame, uri: str) -> Vocabulary:
    """Count the tokens in the ``text`` column and write the vocabulary shards under ``uri``."""
    partial_counts = texts.mapInArrow(_count_tokens, "hash long, count long")
    words = materialize_and_free_shuffle(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    bits = max((words.count() // _WORDS_PER_FILE).bit_length(), 1)

    def write_shard(shard: pa.Table) -> pa.Table:
        hashes = shard["hash"].to_numpy().view(np.uint64)
        shard_id = shard["number"][0].as_py()
        order = np.argsort(hashes)
        offsets = counts_to_offsets(shard["count"].to_numpy()[order])
        write_arrays(
            f"{uri}/words-{shard_id}", {"hashes": hashes[order], "before": offsets}
        )
        return pa.table(
            {"number": [shard_id], "words": [len(hashes)], "tokens": offsets[-1:]}
        )

    shards = words.withColumn("number", shiftrightunsigned("hash", 64 - bits)).groupBy(
        "number"
    )
    shard_stats = shards.applyInArrow(
        write_shard, "number long, words long, tokens long"
    )
    sizes = np.zeros((2, 1 << bits), np.int64)
    for shard_id, *size in shard_stats.collect():
        sizes[:, shard_id] = size
    return Vocabulary(uri, bits, *(counts_to_offsets(size).tolist() for size in sizes))
