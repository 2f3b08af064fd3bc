"""Logistic regression that classifies paragraphs into licence families using word n-grams."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimcast.llm.frames import (
    bounded_sample,
    create_literal_df,
    bind_once,
    text_or_empty,
)
from claimcast.llm.license_notices import (
    HARD_NEGATIVES,
    VERSIONS,
    build_license_templates,
)
from claimcast.sources.workspace import materialize

UNKNOWN_LICENSE = "unknown"

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_NUM_VARIANTS = 12
_CALIBRATE_ONE_IN = 4
_DROPOUT_RATE = 0.06


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated classifier weights and the templates used to confirm predictions.

    Attributes:
        classes: ``"unknown"`` followed by the licence families.
        vocabulary: Unigram and bigram features.
        weights: Coefficients, indexed by feature and then by class.
        intercepts: Per-class logits for a paragraph with no features.
        templates: For each class, the bigrams of each of its notices.
    """

    classes: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[str]]]


def extract_word_ngrams(
    text: Column, vocabulary: Sequence[str] | None = None
) -> Column:
    """Extract distinct lowercase unigrams and bigrams, optionally restricted to ``vocabulary``."""

    def build_ngrams(words: Column) -> Column:
        bigrams = zip_with(
            words,
            F.slice(words, 2, size(words)),
            lambda first, second: when(
                first.isNotNull(), concat(first, lit(" "), second)
            ),
        )
        return array_distinct(array_compact(concat(words, bigrams)))

    words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    if vocabulary is None:
        return bind_once(words, build_ngrams)
    # Most corpus words are out of vocabulary. Nulling them first avoids building their bigrams.
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]
    known_words = transform(words, lambda word: when(word.isin(unigrams), word))
    return F.filter(
        bind_once(known_words, build_ngrams), lambda ngram: ngram.isin(list(vocabulary))
    )


def train_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_paragraphs: int = 2000,
) -> LicenseModel:
    """Fit a multinomial logistic regression on notices, with corpus paragraphs as negatives.

    Notices are augmented with word dropout and surrounding prose. The ``"unknown"`` class is
    trained on hard negatives and on corpus paragraphs that resemble no notice. A quarter of the
    examples is held out to calibrate the probabilities by fitting a temperature and an offset for
    that class. If the corpus is empty, the hard negatives are the only negative examples.

    Args:
        docs: DataFrame with a ``text`` column.
        templates: ``(family, notice)`` pairs. Defaults to common public licences.
        max_paragraphs: Maximum number of corpus paragraphs to train on, sampled by hash.
    """
    spark, templates = docs.sparkSession, list(templates or build_license_templates())
    labeled_texts = [*templates, *((UNKNOWN_LICENSE, text) for text in HARD_NEGATIVES)]
    labeled_df = create_literal_df(spark, labeled_texts, "family string, text string")
    ngram_rows = labeled_df.select("family", extract_word_ngrams(col("text"))).collect()
    vocabulary = sorted(
        {ngram for _, ngrams in ngram_rows for ngram in ngrams},
        key=lambda g: (len(g), g),
    )
    classes = [UNKNOWN_LICENSE, *sorted({family for family, _ in templates})]
    template_bigrams = [
        [
            [ngram for ngram in ngrams if " " in ngram]
            for family, ngrams in ngram_rows
            if family == name
        ]
        for name in classes[1:]
    ]
    notices = [
        set(notice) for family_notices in template_bigrams for notice in family_notices
    ]
    if not all(notices):
        raise ValueError("a template needs at least two words")

    prose_features = _sample_prose_features(docs, vocabulary, notices, max_paragraphs)
    examples = [
        (classes.index(family), text, context, index % _CALIBRATE_ONE_IN == 0)
        for index, (family, text, context) in enumerate(
            _generate_training_examples(labeled_texts, prose_features), 1
        )
    ]
    schema = "label int, text string, around array<string>, held_out boolean"
    ngrams_df = create_literal_df(spark, examples, schema).select(
        "label",
        "held_out",
        array_union(extract_word_ngrams(col("text")), "around").alias("grams"),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    features_df = materialize(vectorizer.transform(ngrams_df).drop("grams"))

    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, tol=1e-3
    )
    model = regression.fit(features_df.filter(~col("held_out")))
    calibration_df = model.transform(features_df.filter("held_out")).select(
        "rawPrediction", "label"
    )
    scale, offsets = _calibrate(*map(np.array, zip(*calibration_df.collect())))
    return LicenseModel(
        classes,
        vocabulary,
        (scale * model.coefficientMatrix.toArray().T).round(4).tolist(),
        (scale * model.interceptVector.toArray() + offsets).round(4).tolist(),
        [[], *template_bigrams],
    )


def _sample_prose_features(
    docs: DataFrame, vocabulary: list[str], notices: list[set[str]], max_paragraphs: int
) -> list[list[str]]:
    """Return n-grams of sampled paragraphs, skipping any with at least half a notice's bigrams."""
    sampled_docs_df = bounded_sample(
        docs.select(text_or_empty().alias("text")), max_paragraphs, "text"
    )
    paragraphs_df = sampled_docs_df.select(
        explode(split("text", "\n")).alias("text")
    ).distinct()
    sampled_paragraphs_df = paragraphs_df.orderBy(xxhash64("text")).limit(
        max_paragraphs
    )
    ngrams_df = materialize(sampled_paragraphs_df).select(
        extract_word_ngrams(col("text"), vocabulary)
    )
    return [
        ngrams
        for (ngrams,) in sorted(ngrams_df.collect())
        if all(2 * len(notice.intersection(ngrams)) < len(notice) for notice in notices)
    ]


def _generate_training_examples(
    labeled_texts: list[tuple[str, str]], prose_features: list[list[str]]
) -> Iterator[tuple[str, str, list[str]]]:
    """Yield ``(family, text, context n-grams)`` for original, augmented and prose-only examples."""
    rng = random.Random(0)
    for family, text in labeled_texts:
        yield family, text, []
        for _ in range(_NUM_VARIANTS - 1):
            words = [word for word in text.split() if rng.random() >= _DROPOUT_RATE]
            context = (
                rng.choice(prose_features)
                if prose_features and rng.random() < 0.5
                else []
            )
            yield family, " ".join([*words, rng.choice(VERSIONS)]), context
    yield from ((UNKNOWN_LICENSE, "", ngrams) for ngrams in prose_features)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class offset that minimize log loss."""
    is_unknown = np.eye(logits.shape[1])[0]

    def compute_log_loss(params: tuple[float, float]) -> float:
        scaled = params[0] * logits + params[1] * is_unknown
        return np.mean(
            np.logaddexp.reduce(scaled, axis=1) - scaled[np.arange(len(labels)), labels]
        )

    scale, offset = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=compute_log_loss
    )
    return scale, offset * is_unknown
