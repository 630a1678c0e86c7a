"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity.

With the full vocabulary, a text's nearest neighbours are those on the same topic, because abuse is
only a few words among hundreds. Features are therefore limited to terms associated with the toxic
label, the standard feature selection for kNN classifiers (Yang and Pedersen, 1997). The rest of a
text forms a residual dimension unique to that text, so an isolated term in a long text gives low
similarity to every example.

The index is bounded in size and shipped to every task, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    make_valid_utf8,
)

from tagstream.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_list_array,
    counts_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from tagstream.llm.block_max import BlockMaxIndex, SparseRows
from tagstream.llm.frames import (
    hash_fraction,
    sample_examples,
    materialize_and_free_shuffle,
    make_text_udf,
    with_struct_fields,
)
from tagstream.llm.tokens import tokenize_letters, slice_by_bytes

SCORE_SCHEMA = (
    "score double, predicted int, terms array<string>,"
    " evidence array<struct<example_id: long, toxic: int, similarity: double>>"
)

MAX_EXAMPLES = 50_000

_STEM_LETTERS = 5
# Each word's contribution to the squared norm of its text's vector (the residual dimension).
_REST_PER_WORD = 0.5
_EVIDENCE_EXAMPLES = 3
# G statistic thresholds for feature selection. Cross-validation chooses among them.
_TERM_LEVELS = (48, 24, 16, 12, 8)
_CANDIDATE_LEVEL = 4
# A term must also be this many times as frequent in toxic examples as in clean ones.
_MIN_RATIO = 2
_FOLDS = 5
_MAX_FOLD_QUERIES = 1000
_RIDGE = 0.05


class TermCounts(NamedTuple):
    """Sparse term frequencies (``rows``) and the total word count (``words``) of each text."""

    rows: SparseRows
    words: np.ndarray

    def take(self, indices: np.ndarray) -> "TermCounts":
        return TermCounts(self.rows.take(indices), self.words[indices])

    def vectors(self, idf: np.ndarray) -> SparseRows:
        """Return normalized TF-IDF vectors, omitting the residual dimension and zero-IDF terms."""
        selected = idf[self.rows.terms] > 0
        terms = self.rows.terms[selected]
        lengths = segment_sums(selected.astype(np.int64), self.rows.lengths)
        weights = (1 + np.log(self.rows.weights[selected])) * idf[terms]
        norms = np.sqrt(segment_sums(weights**2, lengths) + _REST_PER_WORD * self.words)
        return SparseRows(terms, weights / np.repeat(norms, lengths), lengths)


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[pa.Array, TermCounts]:
    """Return the vocabulary (built from ``texts`` if None) and each text's term frequencies.

    Every word is a term. A long word also yields a stem, its prefix followed by ``*``, so that
    inflected forms share a term.
    """
    words = tokenize_letters(texts)
    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LETTERS)
    has_stem = pc.greater_equal(pc.utf8_length(words.distinct), _STEM_LETTERS)
    stems = pc.if_else(has_stem, pc.binary_join_element_wise(stems, "*", ""), None)
    batch_terms = pa.concat_arrays([words.distinct, stems])
    if vocabulary is None:
        vocabulary = batch_terms.drop_null().unique()
    vocab_indices = pc.index_in(batch_terms, vocabulary).fill_null(-1).to_numpy()
    term_ids = vocab_indices.reshape(2, len(stems)).take(words.numbers, axis=1)
    width = max(len(vocabulary), 1)
    flat_indices = (counts_to_parent_indices(words.counts) * width + term_ids)[
        term_ids >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    lengths = np.bincount(flat_indices // width, minlength=len(texts))
    return vocabulary, TermCounts(
        SparseRows(flat_indices % width, counts, lengths), words.counts
    )


def _g_statistic(
    toxic: np.ndarray, clean: np.ndarray, total_toxic: int, total_clean: int
) -> np.ndarray:
    """Compute G statistics from per-class document frequencies; 0 unless a term skews toxic."""

    def entropy(*counts: np.ndarray | int) -> np.ndarray:
        total = np.maximum(sum(counts), 1)
        return -sum(count * np.log(np.maximum(count, 1) / total) for count in counts)

    gain = (
        entropy(total_toxic, total_clean)
        - entropy(toxic, clean)
        - entropy(total_toxic - toxic, total_clean - clean)
    )
    return np.where(toxic * total_clean > _MIN_RATIO * clean * total_toxic, 2 * gain, 0)


def _class_document_frequencies(
    rows: SparseRows, labels: np.ndarray, num_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's document frequency in the toxic and in the clean examples."""
    is_toxic = np.repeat(labels == 1, rows.lengths)
    return tuple(
        np.bincount(rows.terms[mask], minlength=num_terms)
        for mask in (is_toxic, ~is_toxic)
    )


def _term_levels(rows: SparseRows, labels: np.ndarray, num_terms: int) -> np.ndarray:
    return _g_statistic(
        *_class_document_frequencies(rows, labels, num_terms),
        labels.sum(),
        len(labels) - labels.sum(),
    )


def _vote_features(nearest: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and the square roots of the toxic and clean votes."""
    is_toxic = labels[nearest.terms]
    votes = [
        segment_sums(nearest.weights**2 * mask, nearest.lengths)
        for mask in (is_toxic, 1 - is_toxic)
    ]
    return np.stack([np.ones(len(nearest.lengths)), *np.sqrt(votes)], axis=1)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit Platt scaling on ``votes`` with Newton's method; return the log loss and coefficients."""
    coefficients = np.zeros(votes.shape[1])
    for _ in range(25):
        probs = _logistic(votes @ coefficients)
        gradient = votes.T @ (probs - labels) + _RIDGE * coefficients
        hessian = (votes.T * probs * (1 - probs)) @ votes + _RIDGE * np.eye(
            len(gradient)
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return (
        np.logaddexp(0, (1 - 2 * labels) * (votes @ coefficients)).sum(),
        coefficients,
    )


def _cross_validate(
    counts: TermCounts, labels: np.ndarray, idf: np.ndarray, num_neighbours: int
) -> tuple[int, np.ndarray]:
    """Return the best G statistic threshold and its calibration, based on out-of-fold votes."""
    folds = np.arange(len(labels)) % _FOLDS
    votes = {min_g: [] for min_g in _TERM_LEVELS}
    val_indices = []
    for fold in range(_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        val_indices.append(np.flatnonzero(folds == fold)[:_MAX_FOLD_QUERIES])
        examples = counts.take(train_indices)
        queries = counts.take(val_indices[-1])
        g_stats = _term_levels(examples.rows, labels[train_indices], len(idf))
        for min_g in _TERM_LEVELS:
            weights = idf * (g_stats >= min_g)
            index = BlockMaxIndex(examples.vectors(weights), len(idf))
            nearest = index.search_all(queries.vectors(weights), num_neighbours)
            votes[min_g].append(_vote_features(nearest, labels[train_indices]))
    val_labels = labels[np.concatenate(val_indices)]
    fits = {
        min_g: _calibrate(np.concatenate(votes[min_g]), val_labels)
        for min_g in _TERM_LEVELS
    }
    best_min_g = min(fits, key=lambda min_g: fits[min_g][0])
    return best_min_g, fits[best_min_g][1]


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN index of examples, with their ``ids`` and ``labels``, over IDF-weighted ``terms``."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    ids: pa.Array
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def score(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        vectors = count_terms(texts, self.terms)[1].vectors(self.idf)
        nearest = self.index.search_all(vectors, self.neighbours)
        score = _logistic(
            (_vote_features(nearest, self.labels) * self.calibration).sum(axis=1)
        )
        is_evidence = concat_ranges(0, nearest.lengths) < _EVIDENCE_EXAMPLES
        example_indices = nearest.terms[is_evidence]
        evidence = to_struct_array(
            example_id=self.ids.take(example_indices),
            toxic=self.labels[example_indices].astype(np.int32),
            similarity=nearest.weights[is_evidence],
        )
        return to_struct_array(
            score=score,
            predicted=(score >= threshold).astype(np.int32),
            terms=to_list_array(self.terms.take(vectors.terms), vectors.lengths),
            evidence=to_list_array(
                evidence, np.minimum(nearest.lengths, _EVIDENCE_EXAMPLES)
            ),
        )


def _candidate_terms(
    examples: DataFrame, max_terms: int, max_postings: int
) -> pa.Array:
    """Select the terms most associated with toxicity, within ``max_terms`` and ``max_postings``."""
    class_sizes = tuple(
        examples.agg(*(count_if(col("label") == label) for label in (1, 0))).first()
    )

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                terms, counts = count_terms(batch["text"][chunk], None)
                toxic, clean = _class_document_frequencies(
                    counts.rows, batch["label"][chunk].to_numpy(), len(terms)
                )
                yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})

    @arrow_udf("double")
    def g_statistic_udf(toxic: pa.Array, clean: pa.Array) -> pa.Array:
        return pa.array(_g_statistic(toxic.to_numpy(), clean.to_numpy(), *class_sizes))

    term_stats = (
        examples.select("text", "label")
        .mapInArrow(count_doc_freqs, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(col("toxic") > 1)
        .withColumn("level", g_statistic_udf("toxic", "clean"))
    )
    candidates = materialize_and_free_shuffle(term_stats).filter(
        col("level") >= _CANDIDATE_LEVEL
    )
    terms = candidates.orderBy(desc("level"), "term").limit(max_terms).toArrow()
    postings = np.cumsum(terms["toxic"].to_numpy() + terms["clean"].to_numpy())
    return (
        terms["term"]
        .filter(postings <= max_postings)
        .combine_chunks()
        .cast(pa.string())
    )


def _compute_idf(corpus: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the IDF of each term over the full corpus."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last term holds the total document count.
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for chunk in slice_by_bytes(batch["text"]):
                np.add.at(
                    doc_freqs, count_terms(batch["text"][chunk], terms)[1].rows.terms, 1
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    texts = corpus.select(make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_doc_freqs, "term long, holders long")
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(len(terms) + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 0.5))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` labels and return ``doc_id``, ``text`` and ``toxic``.

    Labels are sampled by a hash of ``doc_id`` before being joined to the documents, so text is
    never shuffled, regardless of label count. Duplicate labels are deduplicated, and conflicting
    labels are all kept. Labels with a null or with no matching document are dropped. Documents
    that share an id each receive all of that id's labels.
    """
    doc_ids = docs.select("doc_id").distinct().hint("merge")
    distinct_labels = labels.select("doc_id", "toxic").dropna().distinct()
    matched_labels = materialize_and_free_shuffle(
        distinct_labels.join(doc_ids, "doc_id", "semi")
    )
    sample_key = hash_fraction("doc_id")
    sampled = matched_labels.filter(sample_key * matched_labels.count() < max_examples)
    sampled = materialize_and_free_shuffle(
        sampled.orderBy(sample_key, "doc_id", "toxic").limit(max_examples)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")


def train_toxicity_model(
    examples: DataFrame,
    corpus: DataFrame,
    num_neighbours: int = 25,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 10_000,
    max_postings: int = 1_000_000,
) -> ToxicityModel:
    """Train on up to ``max_examples`` rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Rows are sampled by a hash of the text and deduplicated on text and label. Rows with a null
    text or label are dropped. The model has at most ``max_terms`` terms and ``max_postings``
    (term, example) pairs, and no text is collected to the driver. Document frequencies are
    computed over all of ``corpus``. With no examples, every score is 0.5; with no selected terms,
    every score is the fraction of toxic examples.
    """
    labelled = examples.filter(
        col("text").isNotNull() & col("toxic").isNotNull()
    ).select(
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        col("toxic").cast("boolean").cast("int").alias("label"),
    )
    fraction = max_examples / max(labelled.count(), 1)
    sample = materialize_and_free_shuffle(
        sample_examples(labelled, fraction, F.min("doc_id").alias("doc_id"))
    )
    terms = _candidate_terms(sample, max_terms, max_postings)
    idf = _compute_idf(corpus, terms)

    def featurize(texts: pa.Array) -> pa.Array:
        (term_ids, counts, lengths), word_counts = count_terms(texts, terms)[1]
        list_fields = {
            "terms": to_list_array(term_ids, lengths),
            "counts": to_list_array(counts, lengths),
        }
        return to_struct_array(**list_fields, words=word_counts)

    featurize_udf = make_text_udf(
        featurize, "terms array<long>, counts array<long>, words long"
    )
    features = materialize_and_free_shuffle(
        with_struct_fields(sample, featurize_udf("text")).drop("text")
    )
    table = features.orderBy("draw", "label").limit(max_examples).toArrow()
    term_freqs = SparseRows(
        flatten_list_array(table["terms"])[0], *flatten_list_array(table["counts"])
    )
    counts = TermCounts(term_freqs, table["words"].to_numpy())
    labels = table["label"].to_numpy().astype(np.int64)

    min_g, calibration = _cross_validate(counts, labels, idf, num_neighbours)
    idf = idf * (_term_levels(term_freqs, labels, len(idf)) >= min_g)
    index = BlockMaxIndex(counts.vectors(idf), len(idf))
    doc_ids = table["doc_id"].combine_chunks()
    return ToxicityModel(
        terms, idf, index, doc_ids, labels, num_neighbours, calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a document-level toxicity probability and supporting evidence for each ``text``.

    Adds or replaces the columns ``score``, ``predicted`` (1 if ``score >= threshold``), ``terms``
    (the model's terms found in the text) and ``evidence`` (the three nearest examples).
    Votes are weighted by squared cosine similarity, and neighbour ties are broken by text hash.
    A text that is null, empty or matches no terms has no neighbours, and gets the score calibrated
    on such texts in training. Duplicate rows are preserved, and empty input gives empty output.
    """
    score_udf = make_text_udf(lambda texts: model.score(texts, threshold), SCORE_SCHEMA)
    return with_struct_fields(docs, score_udf("text"))
