"""Test the corpus pipeline on synthetic documents with one targeted case per stage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from claimcast.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def make_corpus(spark, rows):
    return documents(spark, rows).withColumns(
        {"lang": lit("en"), "n_chars": expr("0L")}
    )


def test_applies_each_stage_and_packs_clean_documents_unchanged(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(30)}
    texts = {
        doc_id: f"{text}\nShare this page with a friend"
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        40: "too short",
        41: clean_texts[1].replace(" ", "  "),
        42: apply_random_edits(rng, clean_texts[2], 2),
        43: f"Quoting what someone else has written before: «{clean_texts[3][100:500]}» and no more.",
    }
    make_corpus(spark, list(texts.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        **clean_texts,
        43: "Quoting what someone else has written before: «» and no more.",
    }


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_rules", 3),
        ("exact_dedup", 8),
        ("near_dedup", 11),
        ("suffix_array_dedup", 10),
    ],
)
def test_filter_stages_handle_edge_cases_and_preserve_schema(spark, name, survivors):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = generate_text(random.Random(2), 30_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, text), (20, text), (None, text, None)]
    docs = with_clashing_columns(make_corpus(spark, rows))
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert [row.kept for row in result.collect()] == ["mine"] * survivors
    assert stage(spark, make_corpus(spark, []), "").collect() == []


def test_packing_stage_handles_edge_cases(spark):
    docs = with_clashing_columns(
        make_corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (None, None, None)])
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {piece.doc_id for piece in pieces} == {*range(len(EDGE_CASE_TEXTS)), None}
    assert (
        corpus_pipeline.pack_sequences(spark, make_corpus(spark, []), "").collect()
        == []
    )
