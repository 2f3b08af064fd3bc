"""Document- and sentence-level toxicity scoring, trained on document-level labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    log,
    make_valid_utf8,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from claimcast.llm.frames import (
    PassthroughColumns,
    bounded_sample,
    get_shuffle_partitions,
    text_or_empty,
)
from claimcast.llm.noisy_or import fit_noisy_or
from claimcast.sources.workspace import materialize

# A sentence ends at a newline, period, question mark or exclamation mark.
_SENTENCE_RE = re.compile(r"[^\s.!?。！？][^\n.!?。！？]*[.!?。！？]*")
_WORD_RE = re.compile(r"\w+")
_STEM_SIZES = range(4, 11)
_MAX_CACHED_WORDS = 200_000

# Feature selection thresholds: the minimum toxic-to-clean frequency ratio and the minimum
# log-likelihood gain. About one feature in 100,000 reaches this gain by chance.
_MIN_RATIO = 8.0
_MIN_EVIDENCE = 9.0

_SENTENCE_SCORE_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "score": pa.float64()}
)
_DOCUMENT_SCORE_TYPE = pa.struct(
    {"score": pa.float64(), "offending": pa.list_(_SENTENCE_SCORE_TYPE)}
)
_FEATURE_SET_COUNTS_TYPE = pa.list_(
    pa.struct({"features": pa.list_(pa.string()), "times": pa.int64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model in which a sentence's logit is ``bias`` plus the sum of its word weights.

    ``weights`` is keyed by lowercase words and by stems with a ``*`` suffix. Lookup uses the exact
    word first and falls back to the longest matching stem. Unmatched words contribute nothing.
    """

    bias: float
    weights: dict[str, float]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_features: int = 5000,
) -> ToxicityModel:
    """Train a sentence scorer from labels that say whether a document has any toxic sentence.

    Spark selects the words and stems strongly associated with toxic documents and reduces each
    document to its distinct sentence feature sets. :func:`fit_noisy_or` then fits the weights.

    Null labels and labels with no matching document are ignored. An id with multiple labels is
    toxic if any label is, and an id with multiple texts uses the last one in byte order. The model
    has no weights unless both classes are present.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic`` (0 or 1).
        max_documents: Maximum number of labeled documents to train on, sampled by hash.
        max_features: Maximum number of words and stems to keep, ranked by log-likelihood gain.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(
        bounded_sample(materialize(doc_labels), max_documents, "doc_id")
    )
    sample = materialize(
        docs.select("doc_id", _valid_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .repartition(get_shuffle_partitions(docs), "doc_id")
    )
    log_ratios = _compute_log_ratios(sample, max_features)
    features = list(log_ratios)
    log_ratio_values = np.array(list(log_ratios.values()))

    @arrow_udf(from_arrow_type(_FEATURE_SET_COUNTS_TYPE))
    def count_feature_sets(texts):
        lexicon = _Lexicon(features)
        counters = (
            Counter(matches for _, matches in lexicon.read(text.as_py()))
            for text in texts
        )
        return pa.array(
            [list(counter.items()) for counter in counters], _FEATURE_SET_COUNTS_TYPE
        )

    bags = sorted(
        sample.select("doc_id", "toxic", count_feature_sets("text")).collect()
    )
    feature_index = {feature: i for i, feature in enumerate(features)}
    instances = [
        (bag_index, [feature_index[feature] for feature in feature_set], count)
        for bag_index, (_, _, feature_set_counts) in enumerate(bags)
        for feature_set, count in feature_set_counts
    ]
    bias, weights = fit_noisy_or(
        instances, [bag.toxic for bag in bags], log_ratio_values
    )
    return ToxicityModel(bias, dict(zip(features, weights.tolist())))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence: float = 0.5
) -> DataFrame:
    """Score each sentence, and each document as the probability that any sentence is toxic.

    Scores depend only on the text and require no shuffle. Returns one row per input row, so empty
    input gives empty output. Null or empty text scores 0, and long texts are not truncated.

    Returns:
        The input columns followed by ``score`` and ``offending``, which lists the ``start``,
        ``length`` (in characters) and ``score`` of each sentence scoring at least
        ``min_sentence``. Input columns with the same names are replaced.
    """

    def score_document(text: str, lexicon: _Lexicon) -> tuple[float, list[tuple]]:
        total_hazard, offending = 0.0, []
        for (start, end), features in lexicon.read(text):
            logit = model.bias + sum(map(model.weights.get, features))
            hazard = max(logit, 0) + math.log1p(math.exp(-abs(logit)))
            total_hazard += hazard
            if (score := -math.expm1(-hazard)) >= min_sentence:
                offending.append((start, end - start, score))
        return abs(math.expm1(-total_hazard)), offending

    @arrow_udf(from_arrow_type(_DOCUMENT_SCORE_TYPE))
    def score_batch(texts):
        lexicon = _Lexicon(model.weights)
        return pa.array(
            [score_document(text.as_py(), lexicon) for text in texts],
            _DOCUMENT_SCORE_TYPE,
        )

    passthrough = PassthroughColumns(docs, "text")
    scored = passthrough.rows.select("*", inline(array(score_batch(_valid_text()))))
    return passthrough.restore(scored, "score", "offending")


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


class _Lexicon(dict):
    """Bounded cache that maps each word to its feature, or to ``None`` if it has no match."""

    def __init__(self, features: Iterable[str]) -> None:
        self._features = frozenset(features)
        self._beginnings = {feature[: _STEM_SIZES[0]] for feature in self._features}

    def __missing__(self, word: str) -> str | None:
        feature = None
        if word[: _STEM_SIZES[0]] in self._beginnings:
            candidates = (word, *(word[:size] + "*" for size in reversed(_STEM_SIZES)))
            feature = next(filter(self._features.__contains__, candidates), None)
        if len(self) < _MAX_CACHED_WORDS:
            self[word] = feature
        return feature

    def read(self, text: str) -> Iterator[tuple[tuple[int, int], tuple[str, ...]]]:
        """Yield the span and sorted word features of each sentence."""
        for sentence in _SENTENCE_RE.finditer(text):
            features = filter(
                None, map(self.__getitem__, _WORD_RE.findall(sentence[0].lower()))
            )
            yield sentence.span(), tuple(sorted(features))


def _compute_log_ratios(sample: DataFrame, max_features: int) -> dict[str, float]:
    """Select features associated with toxicity and return their log toxic-to-clean ratios."""

    @arrow_udf("array<string>")
    def extract_distinct_words(texts):
        word_sets = (set(_WORD_RE.findall(text.as_py().lower())) for text in texts)
        return pc.split_pattern(pa.array(map(" ".join, word_sets), pa.string()), " ")

    word_counts = materialize(
        sample.select("toxic", explode(extract_distinct_words("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
    )
    totals = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all(totals):
        return {}

    word, toxic, clean = map(col, ("word", "toxic", "clean"))
    stems = [
        when(length(word) >= size, concat(substring(word, 1, size), lit("*")))
        for size in _STEM_SIZES
    ]
    feature_counts = (
        word_counts.withColumn("feature", explode(array_compact(array(word, *stems))))
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    toxic_fraction = totals[0] / sum(totals)
    ratio = (toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1)
    log_likelihood_gain = sum(
        observed
        * log(greatest(observed, lit(1)) / (expected_fraction * (toxic + clean)))
        for observed, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    selected = feature_counts.where(
        (ratio >= _MIN_RATIO) & (log_likelihood_gain >= _MIN_EVIDENCE)
    )
    ranked = selected.orderBy(log_likelihood_gain.desc(), "feature")
    return dict(ranked.select("feature", log(ratio)).take(max_features))
