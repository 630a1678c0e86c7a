"""Capture the plans of all DataFrames a job writes or collects, not just the one it returns."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.classic.dataframe import DataFrame

from tagstream.sources import catalog


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@contextmanager
def on_execution(observe: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``observe`` with each DataFrame before a file write, table insert or ``toArrow``."""

    def patch_action(target: object, name: str, get_df: Callable[..., DataFrame]):
        original = getattr(target, name)

        def wrapper(*args, **kwargs):
            observe(get_df(*args))
            return original(*args, **kwargs)

        return patch.object(target, name, wrapper)

    with ExitStack() as stack:
        for name in ("parquet", "csv", "text", "save"):
            stack.enter_context(
                patch_action(DataFrameWriter, name, lambda writer, *_: writer._df)
            )
        stack.enter_context(patch_action(DataFrame, "toArrow", lambda df: df))
        stack.enter_context(patch_action(catalog, "_insert", lambda _, df: df))
        yield


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame that is written or collected to Arrow."""
    plans = []
    with on_execution(lambda df: plans.append(get_physical_plan(df))):
        yield plans


@contextmanager
def broadcast_sizes() -> Iterator[list[int]]:
    """Capture the row count of each DataFrame passed to ``F.broadcast``."""
    row_counts, original = [], broadcast

    def counting_broadcast(df: DataFrame) -> DataFrame:
        row_counts.append(df.count())
        return original(df)

    with patch.object(F, "broadcast", counting_broadcast):
        yield row_counts
