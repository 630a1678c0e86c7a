"""Shuffle large volumes of small-integer rows as compressed blocks (parcels), one per destination.

As Spark rows, the n-grams of a corpus would take many times the space of its text. Instead, each
batch is represented as a list of integer columns, where the first is each row's destination shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagstream.llm.arrays import find_equal_runs

PARCEL = "route long, parcel binary"

# Maximum blocks per batch, which keeps blocks large. More shards require more shuffle hops.
FAN_OUT = 512
_GATHERED_ROWS = 500_000


def _pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize columns as compressed byte planes, omitting all-zero high-order planes."""
    widths = [
        (int(column.view(np.uint64).max()).bit_length() + 7) // 8 for column in columns
    ]
    planes = [
        column.view(np.uint8).reshape(-1, 8)[:, :w].T
        for column, w in zip(columns, widths)
    ]
    header = bytes([len(columns), *widths]) + len(columns[0]).to_bytes(4)
    return header + pa.compress(np.concatenate(planes).tobytes(), "zstd", asbytes=True)


def _row_count(parcel: bytes) -> int:
    return int.from_bytes(parcel[parcel[0] + 1 : parcel[0] + 5])


def _unpack(blocks: Sequence[bytes]) -> np.ndarray:
    buffer = np.zeros((blocks[0][0], sum(map(_row_count, blocks)), 8), np.uint8)
    offset = 0
    for block in blocks:
        widths = block[1 : block[0] + 1]
        num_rows = _row_count(block)
        payload = pa.decompress(
            block[len(widths) + 5 :], sum(widths) * num_rows, "zstd"
        )
        planes = iter(np.frombuffer(payload, np.uint8).reshape(-1, num_rows))
        for column, width in zip(buffer, widths):
            for byte_idx in range(width):
                column[offset : offset + num_rows, byte_idx] = next(planes)
        offset += num_rows
    return buffer.view("<i8")[:, :, 0]


def first_hop_span(num_shards: int) -> int:
    """Return the number of consecutive shards that share a block on the first shuffle hop."""
    span = 1
    while span * FAN_OUT < num_shards:
        span *= FAN_OUT
    return span


def pack_shuffle_blocks(columns: Sequence[np.ndarray], span: int) -> pa.RecordBatch:
    """Pack the columns into one ``PARCEL`` row per non-empty range of ``span`` shards."""
    routes = columns[0] // span
    sort_idx = np.argsort((routes % FAN_OUT).astype(np.uint16), kind="stable")
    columns, runs = [column[sort_idx] for column in columns], find_equal_runs(
        routes[sort_idx]
    )
    blocks = [_pack([column[run] for column in columns]) for _, run in runs]
    return pa.record_batch({"route": [route for route, _ in runs], "parcel": blocks})


def unpack_shuffle_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each route in a sorted partition with its unpacked rows in bounded-size chunks."""

    def iter_chunks(blocks: Iterable[tuple[int, bytes]]) -> Iterator[np.ndarray]:
        buffer, num_rows = [], 0
        for _, block in blocks:
            buffer.append(block)
            if (num_rows := num_rows + _row_count(block)) >= _GATHERED_ROWS:
                yield _unpack(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield _unpack(buffer)

    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    return (
        (route, iter_chunks(group))
        for route, group in groupby(rows, lambda row: row[0])
    )


def _repack_blocks(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in unpack_shuffle_blocks(batches):
        yield from (pack_shuffle_blocks(columns, span) for columns in chunks)


def rebalance_by_route(blocks: DataFrame) -> DataFrame:
    """Partition and sort blocks by route, allowing Spark to split skewed routes."""
    return blocks.hint("rebalance", "route").sortWithinPartitions("route")


def route_to_shards(blocks: DataFrame, span: int) -> DataFrame:
    """Shuffle and repack blocks covering ``span`` shards until each route is a single shard."""
    while span > 1:
        span //= FAN_OUT
        blocks = rebalance_by_route(blocks).mapInArrow(
            partial(_repack_blocks, span), PARCEL
        )
    return blocks
