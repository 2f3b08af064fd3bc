"""Test toxicity scoring on held-out documents. The small corpus uses made-up words as insults."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, crc32, lit, when

from claimcast.llm.queries import read_table, toxicity_scores
from claimcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.metrics import area_under_roc


def generate_sentences(rng, count):
    return [generate_text(rng, 8) + "." for _ in range(count)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_locates_toxic_sentence_using_only_document_labels(spark):
    rng = random.Random(1)
    rows = [(None, "grolbik"), (0, None)]
    labels = [(None, 1), (999, 1)]
    for doc_id in range(1, 300):
        sentences = generate_sentences(rng, rng.randrange(1, 30))
        if doc_id % 5 == 0:
            sentences[rng.randrange(len(sentences))] = (
                f"{generate_text(rng, 4)} grolb{rng.choice('aeiou')}k!"
            )
        rows.append((doc_id, " ".join(sentences)))
        labels += [(doc_id, int(doc_id % 5 == 0)), (doc_id, 0), (doc_id, None)]
    docs = with_clashing_columns(documents(spark, rows + rows[-9:]))
    model = train_toxicity_model(docs, make_labels_df(spark, labels))

    insult = "What a GROLBUNG you are!"
    clean_text = " ".join(generate_sentences(rng, 3000))
    held_out_docs = documents(
        spark, [(1, f"{clean_text} {insult}\n{clean_text}"), (2, clean_text)]
    )
    toxic_row, clean_row = (
        score_toxicity(held_out_docs, model).orderBy("doc_id").collect()
    )
    assert toxic_row.score > 0.9 and clean_row.score < 0.3 and clean_row.offending == []
    assert [
        toxic_row.text[start : start + length]
        for start, length, _ in toxic_row.offending
    ] == [insult]


def test_combines_sentence_scores_with_noisy_or(spark):
    docs = documents(spark, [(1, "Blarg one. Fine. Blarg two\nBlargish")])
    row = score_toxicity(
        docs, ToxicityModel(-30.0, {"blarg": 30.0}), min_sentence=0.4
    ).first()
    assert row.score == pytest.approx(0.75)
    assert [tuple(span[:2]) for span in row.offending] == [(0, 10), (17, 9)]


def test_scores_edge_case_rows_and_handles_empty_input(spark):
    model = train_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    docs = with_clashing_columns(
        documents(spark, [(None, text, None) for text in EDGE_CASE_TEXTS * 2])
    )
    rows = score_toxicity(docs, model).collect()
    assert [row.text for row in rows] == EDGE_CASE_TEXTS * 2 and rows[0].score == 0
    assert all(0 <= row.score < 0.1 and row.kept == "mine" for row in rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.8), ("large_dir", 0.95)]
)
def test_held_out_auc_and_f1_meet_threshold(spark, request, tables, least):
    data_dir = request.getfixturevalue(tables)
    scores_df = toxicity_scores(spark, data_dir).where("held_out")
    rows = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").toPandas()
    assert area_under_roc(rows["toxic"], rows["score"]) >= least
    # Some low-quality documents are labelled toxic even though no insult remains in their text.
    high_quality = rows.query("quality == 1")
    true_positives = (high_quality["predicted"] & high_quality["toxic"]).sum()
    assert (
        2
        * true_positives
        / (high_quality["predicted"].sum() + high_quality["toxic"].sum())
        >= least
    )


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, sample_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    blank_metadata = dict.fromkeys(["lang", "source"], lit(""))
    for name, columns in (
        ("labels", {"toxic": flipped_label}),
        ("documents", blank_metadata),
    ):
        modified_df = read_table(spark, sample_dir, name).withColumns(columns)
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    original_scores, modified_scores = (
        toxicity_scores(spark, data_dir) for data_dir in (sample_dir, str(tmp_path))
    )
    assert_same_rows(
        original_scores.drop("offending"), modified_scores.drop("offending")
    )
