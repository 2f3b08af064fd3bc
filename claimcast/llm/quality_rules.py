"""Quality rules: remove per-host boilerplate lines and flag low-quality documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from claimcast.llm.frames import (
    PassthroughColumns,
    join_totals_salted,
    bind_once,
    salt_hot_ids,
    text_or_empty,
)
from claimcast.llm.text_statistics import STATISTIC_NAMES, text_statistics
from claimcast.sources.workspace import materialize


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    Attributes:
        line_documents: A boilerplate line must occur in more than this many of a host's documents.
        line_host_share: It must also occur in more than this share of the host's documents.
        removed_share: Reject documents that lose more than this share of their characters.
        min_words: Reject documents with fewer words, regardless of boilerplate.
        repeat_percent: Reject documents with more than this percentage of their words in repeats.
    """

    line_documents: int = 10
    line_host_share: float = 0.005
    removed_share: float = 0.75
    min_words: int = 10
    repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Strip per-host boilerplate lines and check document quality. No Python runs on executors.

    Lines are compared by 64-bit hash, ignoring case, digits and whitespace. Documents with
    identical lines count once: a duplicated page is not boilerplate, and is left for
    deduplication to handle. Only hashes are shuffled for counting.

    The output has one row per input row, so empty input gives empty output. A null text is treated
    as empty and fails the word count check. Null hosts are grouped as one host. Duplicate rows get
    the same result, which does not depend on ``doc_id``, even if null. Blank and purely numeric
    lines are always kept. Texts are never truncated.

    Args:
        docs: Rows with ``doc_id``, ``text`` and the host column.
        host: Column to group by when counting lines.
        limits: See :class:`QualityThresholds`.

    Returns:
        The input columns; the counts from :func:`text_statistics` for the original text;
        ``base_failed`` (too short or too repetitive), ``n_removed_lines``, ``removed_share``,
        ``kept`` (not ``base_failed`` and within the ``removed_share`` threshold) and
        ``clean_text``. These overwrite input columns of the same names.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", host)
    row_key = xxhash64("doc_id", "copy", _host_key(host), text_or_empty())
    keyed_docs = salt_hot_ids(passthrough.rows, "doc_id").withColumn("row_key", row_key)
    lines = materialize(_explode_lines(keyed_docs, host))
    removals = (
        join_totals_salted(
            lines,
            _find_boilerplate_lines(lines, limits),
            ["host_key", "line"],
            "times",
            "row_key",
        )
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("place", "chars"))).alias("removed"))
    )

    # Emit the statistics through a generator so that downstream filters do not recompute them.
    with_stats = keyed_docs.select("*", inline(array(text_statistics(text_or_empty()))))
    removed_lines = coalesce("removed", array())
    removed_chars = aggregate(
        removed_lines["chars"], lit(0), lambda acc, chars: acc + chars
    )
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.repeat_percent * col("n_words")
    )
    removed_share = coalesce(try_divide(removed_chars, col("word_chars")), lit(0.0))
    quality_columns = {
        "base_failed": base_failed,
        "n_removed_lines": size(removed_lines).cast("long"),
        "removed_share": removed_share,
        "kept": ~base_failed & (removed_share <= limits.removed_share),
        "clean_text": _remove_lines(text_or_empty(), removed_lines["place"]),
    }
    result = with_stats.join(removals, "row_key", "left").withColumns(quality_columns)
    return passthrough.restore(result, *STATISTIC_NAMES, *quality_columns)


def _host_key(host: str) -> Column:
    return xxhash64(col(host).cast("string"))


def _explode_lines(docs: DataFrame, host: str) -> DataFrame:
    """Return one narrow row per line, skipping lines with only digits and whitespace."""

    def fingerprint_line(line: Column) -> Column:
        normalized = lower(regexp_replace(line, r"\d+", ""))
        return struct(xxhash64(normalized).alias("line"), length(line).alias("chars"))

    stripped = regexp_replace(
        replace(text_or_empty(), lit(" ")), r"[\x09\x0B-\x0D]+", ""
    )
    hashed = docs.select(
        "row_key",
        _host_key(host).alias("host_key"),
        explode(array(transform(split(stripped, "\n"), fingerprint_line))).alias(
            "lines"
        ),
    )
    return (
        hashed.withColumn("content", xxhash64("lines.line"))
        .select(
            "row_key", "host_key", "content", posexplode("lines").alias("place", "each")
        )
        .select("row_key", "host_key", "content", "place", "each.*")
        .filter(col("line") != xxhash64(lit("")))
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return each host's lines that exceed both thresholds, with occurrence counts in ``times``."""
    frequent_lines = materialize(
        lines.groupBy("host_key", "line")
        .agg(count_distinct("content").alias("documents"), count("*").alias("times"))
        .filter(col("documents") > limits.line_documents)
    )
    host_counts = lines.groupBy("host_key").agg(
        count_distinct("content").alias("host_documents")
    )
    return (
        join_totals_salted(
            frequent_lines, host_counts, ["host_key"], "host_documents", "line"
        )
        .filter(col("documents") > limits.line_host_share * col("host_documents"))
        .select("host_key", "line", "times")
    )


def _remove_lines(text: Column, indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(
            transform(kept_indices, lambda index: get(lines, index)), "\n"
        )

    return when(size(indices) == 0, text).otherwise(
        bind_once(split(text, "\n"), join_remaining)
    )
