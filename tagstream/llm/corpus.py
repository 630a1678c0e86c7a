"""A corpus and its auxiliary tables, stored as ``<name>.parquet`` in one directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tagstream.llm.frames import materialize_and_free_shuffle
from tagstream.llm.mixing import running_sum
from tagstream.session import configure

# Spark's default batch sizes suit rows of about 100 bytes, not whole documents.
_TEXT_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "3800k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply defaults tuned for long texts without overriding explicit settings."""
    for key, value in _TEXT_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark, spark.conf.get("spark.sql.session.timeZone"))


class Corpus:
    """Lazily loaded corpus tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = configure_for_text(spark)
        self._data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._data_dir}/{name}.parquet")

    @cached_property
    def documents(self) -> DataFrame:
        """Corpus documents: doc_id, text, lang, source, n_chars."""
        return self._read("documents")

    @cached_property
    def pages(self) -> DataFrame:
        """Raw web pages: page_id, url, html."""
        return self._read("pages")

    @cached_property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training: item_id, text."""
        return self._read("benchmark")

    @cached_property
    def labels(self) -> DataFrame:
        """Toxicity labels for a subset of the documents: doc_id, toxic (0 or 1)."""
        return self._read("labels")


def round_robin_weights(docs: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1 to ``max_weight`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    sources = materialize_and_free_shuffle(
        sources.withColumns({"unnamed": isnull("source"), "one": lit(1)})
    )
    ranked = running_sum(sources, "one", ["unnamed", "source"])
    return ranked.select(
        "source", ((col("so_far") - 1) % max_weight + 1).alias("weight")
    )
