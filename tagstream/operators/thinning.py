"""Deadband filtering: keep a value only if it differs enough from the last retained value.

Each decision depends on the previous one, so a regular tag is processed sequentially in one task.
A hot tag is range-partitioned into slices and filtered with identical results, in three steps:

1. Each slice lists the candidates for its first retained observation, independent of earlier
   slices, along with the last retained observation that each candidate leads to.
2. A sequential scan over one summary row per slice finds the last observation retained before each
   slice. It only reads a slice's candidates if the slice leaves the deadband, which is rare for a
   rising counter.
3. All slices are filtered in parallel, each seeded with that observation.
"""

from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds

from tagstream.functions.clock import MINUTE
from tagstream.operators.groups import Columns, map_groups
from tagstream.operators.readings import get_distinct_observations
from tagstream.operators.skew import (
    find_hot_keys,
    range_partition_hot_keys,
    split_by_hot_keys,
)
from tagstream.sources.storage import Folder, task_file_system
from tagstream.sources.workspace import materialize, new_scratch_path

# Approximate time and memory cost of one observation in a task, relative to a plain row.
_WEIGHT = 8

_SORT_COLUMNS = ["second", "value_number"]
_THINNED_SCHEMA = "second long, value_number double, skipped long"
_SLICE_SUMMARY_SCHEMA = (
    "size long, low double, high double, last_second long, starts_file string"
)
_CARRYOVER_SCHEMA = "slice int, second long, value_number double, carried_skips long"


@dataclass(frozen=True)
class _DeadbandFilter:
    share: float
    max_pause: int

    def _successors(self, seconds: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the next retained index for each observation, assuming it is itself retained.

        The index is the array length if there is no successor. Uses vectorized binary lifting to
        skip blocks of decreasing width whose min and max lie within the observation's deadband.
        """
        blocks = [(1, values, values)]
        while 2 * blocks[-1][0] <= len(values):
            width, lows, highs = blocks[-1]
            lows = np.minimum(lows[:-width], lows[width:])
            blocks.append((2 * width, lows, np.maximum(highs[:-width], highs[width:])))

        tolerance = self.share * np.abs(values)
        position = np.arange(1, len(values) + 1)
        for width, lows, highs in reversed(blocks):
            idx = np.minimum(position, len(lows) - 1)
            within_band = (
                np.maximum(values - lows[idx], highs[idx] - values) <= tolerance
            )
            position += width * (within_band & (idx == position))
        return np.minimum(position, np.searchsorted(seconds, seconds + self.max_pause))

    def thin(self, second, value_number, carried_skips=None) -> Columns:
        """Apply the deadband filter to sorted observations.

        A first row with ``carried_skips`` set is a seed from an earlier slice and is not emitted.
        """
        successors = self._successors(second, value_number).tolist()
        retained = [0]
        while successors[retained[-1]] < len(second):
            retained.append(successors[retained[-1]])
        retained = np.array(retained)
        skipped = np.diff(retained, prepend=-1) - 1
        if carried_skips is not None and not np.isnan(carried_skips[0]):
            retained, skipped = retained[1:], skipped[1:]
            skipped[:1] += int(carried_skips[0])
        return {
            "second": second[retained],
            "value_number": value_number[retained],
            "skipped": skipped,
        }

    def _possible_starts(self, seconds: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the candidate indices for a slice's first retained observation.

        A candidate is a new running min or max, or the first observation in its second. There are
        none after the value range exceeds every possible deadband or ``max_pause`` has elapsed.
        """
        lows = np.minimum.accumulate(values)
        highs = np.maximum.accumulate(values)
        is_new = np.any(
            [series[1:] != series[:-1] for series in (lows, highs, seconds)], axis=0
        )
        # A deadband containing the first value spans at most 2 * share / (1 - share) of that value.
        too_wide = (highs - lows) * (1 - self.share) > 2.001 * self.share * abs(
            values[0]
        )
        past_cutoff = too_wide | (seconds - seconds[0] >= self.max_pause)
        return np.flatnonzero(np.append(True, is_new & ~past_cutoff[:-1]))

    def summarise(self, folder: str, second, value_number) -> Columns:
        """Summarize a slice and write its candidates to a Parquet file in ``folder`` (step 1)."""
        size = len(second)
        successors = self._successors(second, value_number)
        ends = np.where(successors < size, successors, np.arange(size))
        for _ in range(size.bit_length()):
            ends = ends[ends]

        starts = self._possible_starts(second, value_number)
        candidates = {
            "second": second[starts],
            "number": value_number[starts],
            "end_second": second[ends[starts]],
            "end_number": value_number[ends[starts]],
            "end_skips": size - 1 - ends[starts],
        }
        file_system, path = task_file_system(f"{folder}/{uuid4().hex}")
        pq.write_table(pa.table(candidates), path, filesystem=file_system)
        return {
            "size": [size],
            "low": [value_number.min()],
            "high": [value_number.max()],
            "last_second": second[-1:],
            "starts_file": [path],
        }

    def carry(
        self, folder: str, slice, size, low, high, last_second, starts_file
    ) -> Columns:
        """Compute the state carried into each slice from one tag's sorted summaries (step 2)."""
        file_system, _ = task_file_system(folder)
        retained_second, retained_value, skipped, carryover_rows = -np.inf, 0.0, 0, []

        def should_retain(seconds: np.ndarray, values: np.ndarray) -> np.ndarray:
            outside_band = np.abs(values - retained_value) > self.share * abs(
                retained_value
            )
            return outside_band | (seconds - retained_second >= self.max_pause)

        for i in range(len(slice) - 1):
            skipped += size[i]
            if should_retain(last_second[i], np.array([low[i], high[i]])).any():
                candidates = pq.ParquetFile(
                    starts_file[i], filesystem=file_system
                ).read()
                seconds, values, *ends = (
                    column.to_numpy() for column in candidates.columns
                )
                first_idx = should_retain(seconds, values).argmax()
                retained_second, retained_value, skipped = (
                    end[first_idx] for end in ends
                )
            carryover_rows.append(
                (slice[i + 1], retained_second, retained_value, skipped)
            )
        return (
            dict(zip(("slice", *_SORT_COLUMNS, "carried_skips"), zip(*carryover_rows)))
            or None
        )


def _thin_slices(sliced: DataFrame, deadband: _DeadbandFilter) -> DataFrame:
    folder = Folder(
        sliced.sparkSession, new_scratch_path(sliced.sparkSession, "starts")
    )
    folder.create()
    summarise = partial(deadband.summarise, folder.uri)
    carry = partial(deadband.carry, folder.uri)
    summaries = map_groups(
        sliced, ["tagname", "slice"], summarise, _SLICE_SUMMARY_SCHEMA, _SORT_COLUMNS
    )
    carryover = map_groups(summaries, ["tagname"], carry, _CARRYOVER_SCHEMA, ["slice"])
    seeded = sliced.unionByName(carryover, allowMissingColumns=True)
    return map_groups(
        seeded, ["tagname", "slice"], deadband.thin, _THINNED_SCHEMA, _SORT_COLUMNS
    ).drop("slice")


def thin(
    archive: DataFrame, share: float = 0.01, max_pause_minutes: int = 240
) -> DataFrame:
    """Downsample each tag's observations with a deadband filter.

    Retains the first observation, then any whose relative change from the last retained one exceeds
    ``share`` or that comes at least ``max_pause_minutes`` after it. ``skipped`` counts the
    observations dropped since the previous retained one.
    """
    if max_pause_minutes < 1:
        raise ValueError("The longest pause must be at least a minute")
    deadband = _DeadbandFilter(share, max_pause_minutes * MINUTE)
    observations = get_distinct_observations(archive)
    hot_keys = find_hot_keys(archive, ["tagname"], _WEIGHT)
    if hot_keys is None:
        thinned = map_groups(
            observations, ["tagname"], deadband.thin, _THINNED_SCHEMA, _SORT_COLUMNS
        )
    else:
        regular_rows, hot_rows = split_by_hot_keys(
            materialize(observations), hot_keys, "tagname"
        )
        thinned = map_groups(
            regular_rows, ["tagname"], deadband.thin, _THINNED_SCHEMA, _SORT_COLUMNS
        ).unionByName(
            _thin_slices(
                range_partition_hot_keys(
                    hot_rows, hot_keys, ["tagname", *_SORT_COLUMNS]
                ),
                deadband,
            )
        )
    device_time = timestamp_seconds("second").alias("device_time")
    return thinned.select("tagname", device_time, "value_number", "skipped")
