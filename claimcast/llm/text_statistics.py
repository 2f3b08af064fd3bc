"""Per-document text quality statistics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimcast.llm.frames import bind_once

STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once.
    """

    def compute_counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            bind_once(lines, _count_duplicates),
            bind_once(_windows(words), _count_words_in_repeated_windows),
        )
        return struct(
            *(n.cast("long").alias(name) for n, name in zip(values, STATISTIC_NAMES))
        )

    return bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_counts)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _windows(words: Column) -> Column:
    """Return a 64-bit hash of each five-word sliding window."""
    num_windows = greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))
    shifted = [
        F.slice(words, offset + 1, num_windows) for offset in range(_WINDOW_WORDS)
    ]
    return transform(arrays_zip(*shifted), lambda window: xxhash64(window))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count words in repeated windows. Sorting makes duplicates adjacent, so cost is O(n log n)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return (window["hash"] == get(sorted_windows, i - 1)["hash"]) | (
                window["hash"] == get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, width)
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    width = lit(_WINDOW_WORDS)
    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    repeated_word_count = bind_once(
        bind_once(sort_array(indexed_windows), find_repeated_starts),
        count_covered_words,
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(repeated_word_count)
