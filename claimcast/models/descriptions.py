"""Text classification of loss descriptions into claim segments."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from claimcast.functions.claim_rules import CLAIM_ID
from claimcast.operators.joins import lookup_join

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_WORD_BUCKETS = 1 << 15
# Most hash buckets are empty, so add-one smoothing would dominate the counts of small segments.
_SMOOTHING = 0.01


def segment_suggestions(
    claims: DataFrame, peril_map: DataFrame, split_date: date
) -> DataFrame:
    """Suggest a segment for each claim that has a description and is not in the training set.

    Trains a naive Bayes model on claims reported before ``split_date`` whose peril maps to exactly
    one segment. Features are binary term frequencies over the full description. Suggestions are
    null if the training set is empty.
    """
    unambiguous_perils = (
        peril_map.groupBy(col("raw_peril").alias("peril"))
        .agg(
            F.min("mapped_peril").alias("mapped_segment"),
            F.max("mapped_peril").alias("other"),
        )
        .filter(col("mapped_segment") == col("other"))
    )
    described_claims = lookup_join(
        claims.filter(col("loss_description") != ""), unambiguous_perils, ["peril"]
    )
    tokenizer = RegexTokenizer(
        inputCol="loss_description",
        outputCol="words",
        pattern=_WORD_PATTERN,
        gaps=False,
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS, binary=True
    )
    features_df = hashing_tf.transform(tokenizer.transform(described_claims))
    reported_before_split = (col("date_first_notice_of_loss") < split_date).eqNullSafe(
        True
    )
    is_training = col("mapped_segment").isNotNull() & reported_before_split
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)

    if training_df.isEmpty():
        suggestion = lit(None).cast("string")
    else:
        stages = [
            StringIndexer(inputCol="mapped_segment", outputCol="label"),
            NaiveBayes(smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""),
        ]
        label_indexer, model = Pipeline(stages=stages).fit(training_df).stages
        scoring_df = model.transform(scoring_df)
        suggestion = get(lit(label_indexer.labels), col("prediction").cast("int"))
    return scoring_df.select(
        *CLAIM_ID, "peril", "mapped_segment", suggestion.alias("suggested_segment")
    )
