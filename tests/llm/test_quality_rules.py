"""Test per-document text statistics and per-host boilerplate line removal."""

from __future__ import annotations

import random
from collections import Counter

from claimcast.llm.quality_rules import QualityThresholds, apply_quality_rules
from claimcast.llm.queries import quality_verdicts
from claimcast.llm.text_statistics import STATISTIC_NAMES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    assert_matches_statement,
    documents,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

FOOTER = "Subscribe to our newsletter and never miss another of our {} daily stories"


def compute_text_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na \n<b>|#",
        "x " * 5,
        "x " * 6,
        "ab c d e f a bc d e f",
    ]
    texts += [generate_text(rng, n_words, vocabulary=3) for n_words in range(4, 80)]
    texts += [generate_text(rng, 200_000, vocabulary=14), "same " * 200_000]
    result = apply_quality_rules(documents(spark, list(enumerate(texts))))
    counts = result.orderBy("doc_id").select(*STATISTIC_NAMES).collect()
    assert counts == [compute_text_statistics(text or "") for text in texts]


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(spark):
    rng = random.Random(2)
    bodies = [generate_text(rng, 30) for _ in range(320)]
    rows = [(n, f"{bodies[n]}\n\n{FOOTER.format(n)}\n42", "busy") for n in range(300)]
    rows += [(n, f"{bodies[n]}\n{FOOTER.format(n)}", "quiet") for n in range(300, 303)]
    rows += [
        (n, f"  {FOOTER.format(n).upper()}\r\n{bodies[n]}", None)
        for n in range(303, 320)
    ]
    rows += [(400, f"thin page\n{FOOTER.format(0)}", "busy")]
    rows += [(n, bodies[0][::-1], "busy") for n in range(500, 550)]
    rows += [rows[0], (None, *rows[1][1:])]
    result = apply_quality_rules(documents(spark, rows))
    verdicts = result.select(
        "doc_id", "clean_text", "n_removed_lines", "kept"
    ).collect()
    actual = {row.doc_id: row[1:] for row in verdicts}

    assert len(verdicts) == len(rows) and not uses_python_udf(result)
    assert all(actual[n] == (f"{bodies[n]}\n\n42", 1, True) for n in range(300))
    assert actual[None] == actual[1]
    assert actual[300] == (rows[300][1], 0, True)
    assert actual[303] == (bodies[303], 1, True)
    assert actual[400] == ("thin page", 1, False)
    assert actual[500] == (bodies[0][::-1], 0, True)


def test_removes_line_only_when_both_thresholds_are_exceeded(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 12) + "\nin half" * (n < 4) + "\nin more" * (n < 5)
        for n in range(8)
    ]
    docs = documents(spark, list(enumerate(texts)))
    for thresholds in (QualityThresholds(1, 0.5), QualityThresholds(4, 0.0)):
        first_row = (
            apply_quality_rules(docs, limits=thresholds).filter("doc_id = 0").first()
        )
        assert first_row.clean_text.split("\n")[1:] == ["in half"]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    row = apply_quality_rules(
        with_clashing_columns(documents(spark, [(1, None)]))
    ).first()
    assert (row.text, row.clean_text, row.row_key, row.n_words) == (None, "", "mine", 0)
    assert row.base_failed and row.kept is False
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_report_matches_sql_and_keeps_nearly_all_documents_passing_base_rules(
    spark, sample_dir
):
    result = quality_verdicts(spark, sample_dir)
    stats_df = result.select("doc_id", *STATISTIC_NAMES, "base_failed")
    assert_matches_statement(stats_df, "document_statistics", sample_dir)
    verdict_counts = Counter(map(tuple, result.select("base_failed", "kept").collect()))
    assert (
        verdict_counts[True, True] == 0
        and verdict_counts[False, False] < 0.01 * verdict_counts[False, True]
    )
