"""Language identification using averaged subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' hashed character n-grams and classified
with a linear softmax layer. The model has a fixed size, so prediction needs no shuffle.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagstream.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_list_array,
    mix,
    counts_to_offsets,
    segment_sums,
)
from tagstream.llm.frames import (
    with_join_hint,
    sample_examples,
    materialize_and_free_shuffle,
    make_text_udf,
    with_struct_fields,
)
from tagstream.llm.tokens import code_points, tokenize_letters

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

_LETTER = r"\p{L}"
_SUBWORD_LENGTHS = np.arange(2, 5)
_BUCKET_BITS = 17
_DIMENSIONS = 16
_SLICE_BYTES = 1024 * 1024

# Each example is stored as runs of consecutive subwords, sampled evenly across its text.
_RUNS, _RUN_LENGTH = 32, 8
_BATCH_EXAMPLES = 28
_BATCH_NOISE = 4
_BATCH_RUNS = 6
_EMBEDDING_RATE, _OUTPUT_RATE = 4.0, 0.1
_CALIBRATE_EVERY = 10


def _subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each ``<word>``'s character n-grams and the count per word."""
    chars, lengths = code_points(pc.binary_join_element_wise("<", words, ">", ""))
    hashes = mix(chars.astype(np.uint64))
    buckets = np.empty((len(chars), len(_SUBWORD_LENGTHS)), np.int32)
    for column, length in enumerate(_SUBWORD_LENGTHS):
        hashes = mix(hashes + np.roll(chars, 1 - length))
        buckets[:, column] = hashes >> (64 - _BUCKET_BITS)
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    counts = np.maximum(lengths[:, None] - _SUBWORD_LENGTHS + 1, 0).sum(axis=1)
    return buckets[remaining_chars[:, None] >= _SUBWORD_LENGTHS], counts


def _sample_subword_runs(texts: pa.Array) -> pa.Array:
    """Sample runs of subwords from each text for training. Every text must contain a letter."""
    words = tokenize_letters(texts)
    buckets, subwords_per_word = _subwords(words.distinct)
    word_starts = counts_to_offsets(subwords_per_word[words.numbers])
    text_starts = word_starts[counts_to_offsets(words.counts)]
    sizes = np.diff(text_starts)[:, None, None]
    positions = (
        np.arange(_RUNS)[:, None] * sizes // _RUNS + np.arange(_RUN_LENGTH)
    ) % sizes
    positions = (text_starts[:-1, None, None] + positions).ravel()
    word_indices = np.searchsorted(word_starts, positions, "right") - 1
    sampled = buckets[
        counts_to_offsets(subwords_per_word)[words.numbers[word_indices]]
        + positions
        - word_starts[word_indices]
    ]
    return to_list_array(sampled, np.full(len(texts), _RUNS * _RUN_LENGTH))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageClassifier:
    """Linear classifier over mean subword embeddings. The last class is the unknown language.

    Logits are scaled by ``sharpness * n / (n + doubt)`` for a text of n subwords, because the
    mean embedding is less reliable for short texts.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        scale = self.sharpness * subword_counts / (subword_counts + self.doubt)
        return _softmax((mean_embeddings @ self.output + self.bias) * scale[:, None])

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        words = tokenize_letters(texts)
        buckets, subwords_per_word = _subwords(words.distinct)
        subword_counts = np.maximum(
            segment_sums(subwords_per_word[words.numbers], words.counts), 1
        )
        embedding_sums = [
            segment_sums(
                segment_sums(dimension[buckets], subwords_per_word)[words.numbers],
                words.counts,
            )
            for dimension in self.embeddings.T
        ]
        probs = self.probabilities(
            np.stack(embedding_sums, axis=1) / subword_counts[:, None], subword_counts
        )
        probs[:, -1] = 0
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        predicted = np.where(
            has_letter.to_numpy(False), probs.argmax(axis=1), len(self.languages)
        )
        score = probs[np.arange(len(texts)), predicted]
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted),
            score=score,
            rejected=(score < min_score) | (predicted == len(self.languages)),
        )


def _fit_sgd(
    languages: list[str], runs: np.ndarray, labels: np.ndarray, steps: int
) -> LanguageClassifier:
    """Train with mini-batch SGD on a few runs per example, using random subwords as negatives."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    output_weights = rng.normal(0, 0.5, (_DIMENSIONS, len(languages) + 1))
    bias = np.zeros(len(languages) + 1)
    seq_len = _BATCH_RUNS * _RUN_LENGTH
    for lr_scale in np.linspace(1, 0, steps if languages else 0, endpoint=False):
        batch_indices = rng.integers(len(labels), size=_BATCH_EXAMPLES)
        positives = runs[
            batch_indices[:, None],
            rng.integers(_RUNS, size=(len(batch_indices), _BATCH_RUNS)),
        ]
        negatives = rng.integers(len(embeddings), size=(_BATCH_NOISE, seq_len))
        batch = np.concatenate([positives.reshape(-1, seq_len), negatives])
        targets = np.concatenate(
            [labels[batch_indices], np.full(_BATCH_NOISE, len(languages))]
        )

        mean_embeddings = embeddings[batch].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ output_weights + bias)
        logit_grads[np.arange(len(batch)), targets] -= 1
        update = (
            logit_grads @ output_weights.T * (lr_scale * _EMBEDDING_RATE / seq_len)
        ).astype(np.float32)
        flat_indices = batch[:, :, None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.subtract.at(
            embeddings.ravel(),
            flat_indices.ravel(),
            np.repeat(update, seq_len, axis=0).ravel(),
        )
        output_weights -= (
            lr_scale * _OUTPUT_RATE * mean_embeddings.T @ logit_grads / len(batch)
        )
        bias -= lr_scale * _OUTPUT_RATE * logit_grads.mean(axis=0)
    if len(bias) < _DIMENSIONS:
        # With few classes, it is cheaper to apply the output layer before averaging than after.
        embeddings = embeddings @ output_weights
        output_weights = np.eye(len(bias))
    return LanguageClassifier(
        languages, np.asfortranarray(embeddings, float), output_weights, bias
    )


def _calibrate(
    model: LanguageClassifier, runs: np.ndarray, labels: np.ndarray
) -> LanguageClassifier:
    """Grid-search the logit scaling to minimize log loss on full and truncated holdout examples."""
    lengths = [1, 2, 4, 8, _RUNS]
    run_means = np.stack([model.embeddings[example].mean(axis=1) for example in runs])
    mean_embeddings = np.concatenate(
        [run_means[:, -length:].mean(axis=1) for length in lengths]
    )
    subword_counts = np.repeat(lengths, len(runs)) * _RUN_LENGTH
    target_indices = np.arange(len(mean_embeddings)), np.tile(labels, len(lengths))

    def compute_loss(candidate: LanguageClassifier) -> float:
        probs = candidate.probabilities(mean_embeddings, subword_counts)[target_indices]
        # Smooth the targets, since n examples can't establish an error rate below about 1/n (Platt,
        # 1999). The epsilons stop a few mislabelled examples from lowering confidence everywhere.
        return -(
            np.log(probs + 1e-3) + np.log(1 - probs + 1e-12) / (len(probs) + 1)
        ).mean()

    grid = product(2 ** np.arange(-3, 2.5, 0.5), 2 ** np.arange(1, 8))
    return min(
        (replace(model, sharpness=a, doubt=b) for a, b in grid), key=compute_loss
    )


def train_language_classifier(
    docs: DataFrame, max_examples: int = 20_000, steps_per_language: int = 600
) -> LanguageClassifier:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` distinct documents.

    The limit is split evenly across languages. Each example is collected as 1 KB of features
    regardless of length, and every tenth example per language is held out for calibration. Rows
    with no language or no letters are skipped; if none remain, the model always predicts ``und``.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    labelled = labelled.select("text", col("lang").alias("label"))
    label_counts = materialize_and_free_shuffle(labelled.groupBy("label").count())
    quota = max_examples / max(label_counts.count(), 1)
    sample = sample_examples(
        labelled.join(with_join_hint(label_counts), "label"), quota / col("count")
    )
    runs_col = make_text_udf(_sample_subword_runs, "array<int>", _SLICE_BYTES)(
        "text"
    ).alias("runs")
    examples = materialize_and_free_shuffle(sample.select("draw", "label", runs_col))
    table = examples.orderBy("draw", "label").limit(max_examples).toArrow()

    languages = sorted(table["label"].unique().to_pylist())
    labels = pc.index_in(table["label"], pa.array(languages, pa.string())).to_numpy()
    runs = flatten_list_array(table["runs"])[0].reshape(-1, _RUNS, _RUN_LENGTH)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    model = _fit_sgd(
        languages,
        runs[~is_holdout],
        labels[~is_holdout],
        steps_per_language * len(languages),
    )
    return (
        _calibrate(model, runs[is_holdout], labels[is_holdout])
        if is_holdout.any()
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Add the predicted language of each full ``text``, its probability and a ``rejected`` flag.

    A text is rejected if the probability is below ``min_score``, meaning it is too short or in an
    unknown language. Null texts and texts with no letters are labelled ``und``, scored 0 and
    rejected. Ties go to the language that sorts first. Each prediction depends only on the row's
    text, so duplicates are preserved and empty input produces empty output. Existing
    ``lang_pred``, ``score`` and ``rejected`` columns are replaced.
    """
    predict_udf = make_text_udf(
        lambda texts: model.predict(texts, min_score), PREDICTION_SCHEMA, _SLICE_BYTES
    )
    return with_struct_fields(docs, predict_udf("text"))
