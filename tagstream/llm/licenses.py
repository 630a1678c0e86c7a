"""Detect licence notices in documents and classify them by family.

A logistic regression on unigrams and bigrams classifies each paragraph as a licence family or as
ordinary text, the unknown class. A prediction is confirmed only if the paragraph also contains most
of a template from that family. The model is a small table of weights, which is used to filter out
ordinary paragraphs map-side, so only candidate notices are shuffled. Uses only built-in Spark
functions and Spark ML.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exp,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from tagstream.llm.frames import (
    attach_results,
    hash_fraction,
    row_key,
    materialize_and_free_shuffle,
)
from tagstream.llm.license_texts import LOOKALIKES, get_templates

UNKNOWN = "unknown"

_WORD = r"[\p{L}\p{N}]+"
# A line break ends a paragraph, unless it falls mid-sentence between two lines containing words.
_PARAGRAPH_BREAK = r"\n(?:(?<![\p{L}\p{N},;]\r?\n)|(?=[^\p{L}\p{N}\n]*+\n))"
_VARIANTS = 12
_DROPPED_WORDS = 0.08
_CALIBRATION_SHARE = 0.25
_SHARPNESSES = (0.5, 0.75, 1.0, 1.25, 1.5, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, 0.0, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A licence family classifier in which class 0 is ``unknown``.

    ``weights`` holds each known n-gram's per-class weights, and ``wordings`` each template's
    bigrams. Both are broadcast, since their sizes depend only on the templates. Calibration scales
    all logits by ``sharpness`` and adds ``unknown_offset`` to the unknown class's logit.
    """

    classes: list[str]
    biases: list[float]
    weights: DataFrame
    wordings: DataFrame
    sharpness: float | Column = 1.0
    unknown_offset: float | Column = 0.0

    def logits(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Compute uncalibrated ``logits`` for each key from the ``words`` column."""
        ngrams = rows.select(*keys, explode_outer(_ngram_hashes("words")).alias("gram"))
        class_logits = [
            coalesce(F.sum(col("weights")[class_index]), lit(0.0)) + bias
            for class_index, bias in enumerate(self.biases)
        ]
        weighted = ngrams.join(broadcast(self.weights), "gram", "left")
        return weighted.groupBy(*keys).agg(array(*class_logits).alias("logits"))

    def probability(self, number: Column) -> Column:
        """Compute the calibrated probability of class ``number`` from the ``logits`` column."""

        def calibrate(logit: Column, index: Column) -> Column:
            return (
                logit * self.sharpness + (index == 0).cast("int") * self.unknown_offset
            )

        class_logit = calibrate(get("logits", number), number)
        odds = transform(
            "logits", lambda logit, i: exp(calibrate(logit, i) - class_logit)
        )
        return 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)


def _constant_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Like ``createDataFrame``, but without running Python on the executors."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    parsed = inline(from_json(lit(rows_json), ArrayType(struct_type)))
    return materialize_and_free_shuffle(spark.range(1, numPartitions=1).select(parsed))


def _constant_lookup(values: Mapping[int, float]) -> Callable[[Column], Column]:
    """Return a function that looks up hashes in a column expression, defaulting to 0.

    Spark's map lookup is a linear scan, so the entries are split into hash buckets.
    """
    buckets = [[] for _ in range(len(values) + 1)]
    for key in values:
        buckets[key % len(buckets)].append(key)
    # array_position is 1-based and returns 0 for a missing key, so index 0 holds the default.
    bucket_values = [[0.0, *map(values.get, bucket)] for bucket in buckets]
    keys_col = from_json(lit(json.dumps(buckets)), "array<array<long>>")
    values_col = from_json(lit(json.dumps(bucket_values)), "array<array<double>>")

    def lookup(key: Column) -> Column:
        bucket = pmod(key, lit(len(buckets)))
        return values_col[bucket][array_position(keys_col[bucket], key)]

    return lookup


def _tokenize(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0).alias("words")


def _bigram_hashes(words: str) -> Column:
    num_bigrams = greatest(size(words) - 1, lit(0))
    left = F.slice(words, 1, num_bigrams)
    right = F.slice(words, 2, num_bigrams)
    return array_distinct(zip_with(left, right, lambda a, b: xxhash64(a, b)))


def _ngram_hashes(words: str) -> Column:
    """Return the hashes of the distinct unigrams and bigrams."""
    unigrams = array_distinct(transform(words, lambda word: xxhash64(word)))
    return concat(unigrams, _bigram_hashes(words))


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text")
    return docs.select(row_key(), "text").select("key", paragraphs)


def _match_templates(
    rows: DataFrame, template_bigrams: DataFrame, *keys: str
) -> DataFrame:
    """Find the ``template`` with the highest fraction of matched bigrams per key and family."""
    bigrams = rows.select(*keys, explode_outer(_bigram_hashes("words")).alias("pair"))
    similarities = (
        bigrams.join(broadcast(template_bigrams), "pair")
        .groupBy(*keys, "family", "template", "pairs")
        .agg((count("*") / col("pairs")).alias("similarity"))
    )
    best_match = F.max(struct("similarity", "pairs", "template")).alias("best")
    best_match = similarities.groupBy(*keys, "family").agg(best_match)
    return best_match.select(*keys, "family", "best.similarity", "best.template")


def _sample_background(
    docs: DataFrame, template_bigrams: DataFrame, limit: int
) -> DataFrame:
    """Sample and tokenize at most ``limit`` corpus paragraphs that match no template."""
    sampled_docs = docs.filter(hash_fraction("doc_id") * docs.count() < limit)
    paragraphs = (
        _split_paragraphs(sampled_docs)
        .select(xxhash64("text").alias("draw"), "text")
        .distinct()
    )
    sample = materialize_and_free_shuffle(
        paragraphs.orderBy("draw").limit(limit).select("draw", _tokenize("text"))
    )
    notices = _match_templates(sample, template_bigrams, "draw").filter(
        col("similarity") >= 0.5
    )
    return sample.join(notices, "draw", "anti")


def _build_training_examples(templates: DataFrame, background: DataFrame) -> DataFrame:
    """Build labelled ``words`` from templates augmented by word dropout, plus background text."""
    variants = templates.withColumn(
        "variant", explode(sequence(lit(0), lit(_VARIANTS - 1)))
    )
    variants = variants.withColumn("draw", xxhash64("template", "variant"))
    skip_dropout = col("variant") < _VARIANTS // 3
    retained_words = F.filter(
        "words",
        lambda _, i: skip_dropout | (hash_fraction("draw", i) >= _DROPPED_WORDS),
    )
    examples = variants.select("draw", retained_words.alias("words"), "label")
    examples = examples.union(background.withColumn("label", lit(0)))
    examples = examples.withColumn("unseen", hash_fraction("draw") < _CALIBRATION_SHARE)
    # Use one partition: there are only a few thousand examples regardless of corpus size, and each
    # training iteration runs a Spark job.
    return materialize_and_free_shuffle(
        examples.repartition(1).sortWithinPartitions("draw")
    )


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Return the model calibrated by grid search to minimise log loss on ``examples``."""
    grid = (
        model.logits(examples, "draw", "label")
        .withColumn("sharpness", explode(lit(list(_SHARPNESSES))))
        .withColumn("unknown_offset", explode(lit(list(_UNKNOWN_OFFSETS))))
    )
    params = {name: col(name) for name in ("sharpness", "unknown_offset")}
    loss = avg(-log(replace(model, **params).probability(col("label")))).alias("loss")
    best_params = (
        grid.groupBy(*params).agg(loss).orderBy("loss", *params).select(*params).first()
    )
    return replace(model, **best_params.asDict())


def train_license_model(docs: DataFrame, max_background: int = 2000) -> LicenseModel:
    """Train the classifier on ``license_texts``, with corpus paragraphs as negative examples.

    At most ``max_background`` paragraphs are sampled. The corpus may be empty.
    """
    spark = docs.sparkSession
    texts = [*get_templates(), *((UNKNOWN, text) for text in LOOKALIKES)]
    classes = [UNKNOWN, *sorted({family for family, _ in get_templates()})]
    labelled = ((family, text, classes.index(family)) for family, text in texts)
    templates = _constant_table(
        spark, labelled, "family string, template string, label int"
    )
    templates = templates.select("*", _tokenize("template"))
    template_bigrams = templates.filter(col("label") > 0).withColumn(
        "all", _bigram_hashes("words")
    )
    num_bigrams = size("all").alias("pairs")
    bigram = explode("all").alias("pair")
    template_bigrams = materialize_and_free_shuffle(
        template_bigrams.select("family", "template", num_bigrams, bigram)
    )
    examples = _build_training_examples(
        templates, _sample_background(docs, template_bigrams, max_background)
    )

    terms = _ngram_hashes("words").cast("array<string>").alias("terms")
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(
        templates.select(terms)
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=0.0003, standardization=False, maxIter=60
    ).fit(vectorizer.transform(examples.filter("not unseen").select("label", terms)))
    ngram_weights = lr_model.coefficientMatrix.toArray().T.tolist()
    weight_rows = zip(map(int, vectorizer.vocabulary), ngram_weights)
    weights = _constant_table(spark, weight_rows, "gram long, weights array<double>")
    model = LicenseModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, template_bigrams
    )
    return _calibrate(model, examples.filter("unseen"))


def _contenders(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the ``words`` of paragraphs where a family could be as likely as the unknown class.

    Each n-gram contributes the largest margin of any family over the unknown class. The sum is an
    upper bound on every family's margin, so no notice is dropped, and it needs no shuffle.
    """
    margin = array_max(F.slice("weights", 2, len(model.classes))) - col("weights")[0]
    get_margin = _constant_lookup(dict(model.weights.select("gram", margin).collect()))
    upper_bound = aggregate(
        _ngram_hashes("words"), lit(0.0), lambda acc, ngram: acc + get_margin(ngram)
    )
    threshold = (
        model.biases[0] + model.unknown_offset / model.sharpness - max(model.biases[1:])
    )
    # The generator blocks predicate pushdown, which would re-tokenize the text for each reference.
    words = explode(array(_tokenize("text"))).alias("words")
    return paragraphs.select("key", "paragraph", words).filter(upper_bound >= threshold)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add each document's primary ``license``, all its ``licenses``, and supporting ``findings``.

    A finding is a paragraph whose predicted class is a family, with at least ``min_probability``.
    It is ``confirmed`` if the paragraph contains at least ``min_similarity`` of the bigrams of one
    of that family's templates. ``licenses`` lists the confirmed families, and ``license`` is the
    most probable one (ties go to the earliest paragraph), or ``unknown`` if there are none.
    Existing columns with these names are replaced.

    Long texts are scanned in full. Null and empty texts are ``unknown`` with no findings.
    Duplicate rows are preserved with equal results, and empty input gives empty output.
    """
    key_cols = ["key", "paragraph"]
    candidates = materialize_and_free_shuffle(
        _contenders(_split_paragraphs(docs), model).dropDuplicates(key_cols)
    )

    best_class = (array_position("logits", array_max("logits")) - 1).cast("int")
    predictions = (
        model.logits(candidates, *key_cols)
        .withColumn("best", best_class)
        .select(
            *key_cols,
            get(lit(model.classes), "best").alias("family"),
            F.round(model.probability(col("best")), 6).alias("probability"),
        )
    )
    findings = (
        predictions.filter(
            (col("family") != UNKNOWN) & (col("probability") >= min_probability)
        )
        .join(
            _match_templates(candidates, model.wordings, *key_cols),
            [*key_cols, "family"],
            "left",
        )
        .fillna(0.0, "similarity")
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )

    finding = struct(
        "paragraph", "family", "probability", "template", "similarity", "confirmed"
    )
    sort_key = struct(-col("probability"), "paragraph", "family")
    results = findings.groupBy("key").agg(
        F.min(when(col("confirmed"), sort_key))["family"].alias("license"),
        sort_array(collect_set(when(col("confirmed"), col("family")))).alias(
            "licenses"
        ),
        sort_array(collect_list(finding)).alias("findings"),
    )
    defaults = {"license": lit(UNKNOWN), "licenses": array(), "findings": array()}
    scanned = attach_results(docs, row_key(), materialize_and_free_shuffle(results))
    return scanned.withColumns(
        {name: coalesce(name, defaults[name]) for name in defaults}
    )
