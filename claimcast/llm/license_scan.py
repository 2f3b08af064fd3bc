"""Paragraph-level detection of licence notices in documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    get,
    lit,
    size,
    split,
    struct,
    transform,
    zip_with,
)

from claimcast.llm.frames import (
    PassthroughColumns,
    typed_literal,
    bind_once,
    text_or_empty,
)
from claimcast.llm.license_model import (
    UNKNOWN_LICENSE,
    LicenseModel,
    extract_word_ngrams,
)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    paragraph_break: str = r"\n",
) -> DataFrame:
    """Classify each paragraph and keep predictions that match a template of the predicted family.

    The model is embedded in the query plan as literals, so the scan is a single pass with no
    shuffle and no Python on executors. Each input row is returned once, and empty input returns an
    empty DataFrame. Null or empty text has no findings, and text is never truncated. Probability
    ties are resolved in favour of the earliest finding.

    Args:
        docs: DataFrame with a ``text`` column.
        model: Trained model from :func:`claimcast.llm.license_model.train_license_model`.
        min_probability: Threshold below which a paragraph's family is treated as unknown.
        min_similarity: Minimum fraction of a template's bigrams that the paragraph must contain.
        paragraph_break: Regular expression matching the paragraph delimiter.

    Returns:
        The input columns; the top finding's ``license`` (``"unknown"`` if none), ``probability``
        and ``similarity`` (null if none); and all ``findings``, each with those three fields and a
        zero-based ``paragraph`` index. These replace input columns of the same names.
    """

    def classify(paragraph: Column, paragraph_index: Column) -> Column:
        features = extract_word_ngrams(paragraph, model.vocabulary)
        return bind_once(
            features, lambda ngrams: _classify_paragraph(model, ngrams, paragraph_index)
        )

    def meets_thresholds(finding: Column) -> Column:
        is_confident = finding["probability"] >= min_probability
        return is_confident & (finding["similarity"] >= min_similarity)

    passthrough = PassthroughColumns(docs, "text")
    findings = F.filter(
        transform(split(text_or_empty(), paragraph_break), classify), meets_thresholds
    )
    # Emit the findings through a generator (explode) so downstream filters do not recompute them.
    scanned_df = passthrough.rows.withColumn("findings", explode(array(findings)))
    top_finding = get("findings", _argmax(col("findings.probability")))
    summary = {
        "license": coalesce(top_finding["license"], lit(UNKNOWN_LICENSE)),
        "probability": top_finding["probability"],
        "similarity": top_finding["similarity"],
    }
    return passthrough.restore(scanned_df.withColumns(summary), *summary, "findings")


def _classify_paragraph(
    model: LicenseModel, ngrams: Column, paragraph_index: Column
) -> Column:
    """Predict a paragraph's class. Similarity is null for ``"unknown"``, which has no templates."""
    vocabulary = typed_literal(model.vocabulary, "array<string>")
    weights = typed_literal(model.weights, "array<array<double>>")
    templates = typed_literal(model.templates, "array<array<array<string>>>")

    def add_weights(logits: Column, ngram: Column) -> Column:
        ngram_weights = element_at(
            weights, array_position(vocabulary, ngram).cast("int")
        )
        return zip_with(logits, ngram_weights, lambda logit, weight: logit + weight)

    def build_finding(logits: Column) -> Column:
        class_index = _argmax(logits)
        max_logit = array_max(logits)
        softmax_denominator = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        similarities = transform(
            get(templates, class_index),
            lambda bigrams: size(array_intersect(bigrams, ngrams)) / size(bigrams),
        )
        return struct(
            paragraph_index.alias("paragraph"),
            get(typed_literal(model.classes, "array<string>"), class_index).alias(
                "license"
            ),
            (1 / softmax_denominator).alias("probability"),
            array_max(similarities).alias("similarity"),
        )

    return aggregate(
        ngrams,
        typed_literal(model.intercepts, "array<double>"),
        add_weights,
        build_finding,
    )


def _argmax(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")
