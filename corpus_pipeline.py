"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, then mix.

Each stage takes the session, the previous stage's output, and the directory of corpus tables,
from which it reads its labelled examples or the benchmark. All stages but the last return a subset
of their input rows, preserving every column regardless of its name. Empty input produces empty
output, and long texts are never truncated. The filters depend only on the text, so nulls in other
columns have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tagstream.llm.corpus import Corpus, configure_for_text, round_robin_weights
from tagstream.llm.decontamination import drop_leaking_documents, find_leaks
from tagstream.llm.frames import materialize_and_free_shuffle
from tagstream.llm.jaccard_join import drop_near_duplicates
from tagstream.llm.language_id import identify_languages, train_language_classifier
from tagstream.llm.mixing import plan_mix
from tagstream.llm.toxicity import (
    sample_labelled_examples,
    score_toxicity,
    train_toxicity_model,
)


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``doc`` struct so scorers can't overwrite columns."""
    return docs.select("text", struct("*").alias("doc"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no identified language, including null or letterless ones. No dedup."""
    model = train_language_classifier(Corpus(spark, sf_dir).documents)
    return (
        identify_languages(_nest_document(docs), model)
        .filter(~col("rejected"))
        .select("doc.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.7 or higher.

    Null and empty texts score like any text with no model terms. Duplicates get the same result.
    """
    corpus = Corpus(spark, sf_dir)
    examples = sample_labelled_examples(corpus.documents, corpus.labels)
    model = train_toxicity_model(examples, corpus.documents)
    return (
        score_toxicity(_nest_document(docs), model)
        .filter(col("predicted") == 0)
        .select("doc.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null ids sort last, and ties are broken by text hash. All null and blank texts are kept.
    """
    configure_for_text(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_leaking_documents(
        docs, find_leaks(docs, Corpus(spark, sf_dir).benchmark)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order and upsample documents to match source weights, adding ``epoch`` and ``position``.

    Existing columns with those names are overwritten. Texts with no words are excluded, null is a
    separate source, duplicate rows are selected together, and ties are broken by source, then id.
    """
    configure_for_text(spark)
    return plan_mix(docs, round_robin_weights(docs), max_epochs=3).apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
