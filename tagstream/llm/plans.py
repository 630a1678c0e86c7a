"""Ready-to-run reports over a directory of corpus tables, one per operator.

Each report takes ``(spark, data_dir)``. Reports that train a model exclude a fixed fraction of the
documents from training and flag it as ``held_out``, to show how the model performs on unseen text.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tagstream.llm import warc
from tagstream.llm.corpus import Corpus, round_robin_weights
from tagstream.llm.decontamination import find_leaks, mark_leaks, word_count
from tagstream.llm.frames import materialize_and_free_shuffle
from tagstream.llm.html_text import extract_main_text
from tagstream.llm.jaccard_join import similar_documents
from tagstream.llm.language_id import identify_languages, train_language_classifier
from tagstream.llm.language_model import score_texts, train_ngram_model
from tagstream.llm.licenses import scan_licenses, train_license_model
from tagstream.llm.mixing import plan_mix
from tagstream.llm.toxicity import (
    sample_labelled_examples,
    score_toxicity,
    train_toxicity_model,
)
from tagstream.sources.workspace import new_scratch_path


def _is_held_out(num_folds: int, fold: int) -> Column:
    doc_fold = crc32(col("doc_id").cast("string")) % num_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and a low-confidence flag."""
    docs = Corpus(spark, data_dir).documents
    held_out = _is_held_out(3, 1)
    model = train_language_classifier(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", held_out, "text"), model).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.85 on 4-word shingles."""
    return similar_documents(
        Corpus(spark, data_dir).documents, shingle_words=4, threshold=0.85
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    leaks = find_leaks(docs, corpus.benchmark, window_words=10)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return mark_leaks(docs.withColumn("n_words", word_count("text")), leaks).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, with the matching paragraph and template."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    matches = F.filter(
        "findings", lambda x: x["confirmed"] & (x["family"] == col("license"))
    )
    scanned = scan_licenses(docs, train_license_model(docs)).withColumn(
        "proof", get(matches, 0)
    )
    return scanned.select(
        "doc_id",
        "license",
        array_join("licenses", ",").alias("licenses"),
        *(
            f"proof.{name}"
            for name in ("paragraph", "probability", "similarity", "template")
        ),
        size("findings").alias("n_findings"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix of up to 3 epochs."""
    docs = Corpus(spark, data_dir).documents
    return plan_mix(docs, round_robin_weights(docs), max_epochs=3).report()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(Corpus(spark, data_dir).pages)
    return pages.select("page_id", "url", "text", "n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a corpus trigram model."""
    docs = Corpus(spark, data_dir).documents
    held_out = _is_held_out(7, 2)
    model = train_ngram_model(docs.filter(~held_out), new_scratch_path(spark, "ngrams"))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, deduplicating large payloads, and list the records."""
    path = new_scratch_path(spark, "archives")
    records = warc.page_records(Corpus(spark, data_dir).pages, datetime.now(UTC))
    warc.write_archives(warc.deduplicate(records, min_bytes=1000), path)
    payload_bytes = length("payload").cast("long")
    archived = warc.read_archives(spark, path).withColumn(
        "payload_bytes", payload_bytes
    )
    headers = materialize_and_free_shuffle(archived.drop("http_head", "payload"))
    return warc.resolve_revisits(headers, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, matched terms and nearest labelled example."""
    corpus = Corpus(spark, data_dir)
    held_out = _is_held_out(3, 1)
    examples = sample_labelled_examples(
        corpus.documents, corpus.labels.filter(~held_out)
    )
    model = train_toxicity_model(examples, corpus.documents)
    nearest = get("evidence", 0)
    return score_toxicity(
        corpus.documents.select("doc_id", "text"), model, threshold=0.7
    ).select(
        "doc_id",
        held_out,
        "score",
        "predicted",
        array_join("terms", " ").alias("terms"),
        nearest["example_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )
