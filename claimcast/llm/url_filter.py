"""URL filtering against large rule sets, using a token index to select candidate rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_like,
    size,
    struct,
    when,
)

from claimcast.llm.frames import (
    PassthroughColumns,
    join_totals_salted,
    salt_hot_ids,
    text_or_empty,
)
from claimcast.llm.url_rules import ascii_lower, url_tokens
from claimcast.operators.joins import lookup_join
from claimcast.sources.workspace import materialize

# Capture groups: scheme prefix, host, path, and query string or fragment.
_URL_PARTS_PATTERN = r"(?s)\A(.*?://)([^/?#]*)([^?#]*)(.*)"

# Index key for rules with no literal tokens. It is added to every URL so they are always checked.
_WILDCARD_TOKEN = ""


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Assign each page the verdict of the highest-precedence rule that matches its URL.

    Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to
    the index on their tokens, so only candidate rules have their regexes evaluated. Site rules
    take precedence over patterns, then longer rules over shorter ones, then block over allow.
    No Python runs on executors.

    Returns one row per input row, so empty input gives empty output. A null URL is treated as
    empty. A URL without ``://`` has an empty host and path and can only match patterns with no
    domain anchor. Each distinct URL is evaluated once, without truncation. ``page_id`` may be
    null or duplicated.

    Args:
        pages: Rows with ``page_id`` and ``url``.
        rules: Rules from :mod:`claimcast.llm.url_rules`.
        default: Verdict to use when no rule matches.

    Returns:
        The input columns followed by ``host`` (after the first ``://``, ASCII-lowercased),
        ``path``, the matched ``rule`` and its ``rule_kind`` (both null if none matches) and
        ``verdict``. Input columns with the same names are replaced.
    """
    passthrough = PassthroughColumns(pages, "page_id", "url")
    salted_pages = salt_hot_ids(passthrough.rows, "page_id").withColumn(
        "address", text_or_empty("url")
    )
    urls = materialize(salted_pages.groupBy("address").agg(count("*").alias("pages")))
    tokens = urls.select(
        "address",
        explode(array_append(url_tokens(col("address")), _WILDCARD_TOKEN)).alias(
            "token"
        ),
    )

    candidates = lookup_join(
        tokens, materialize(build_rule_index(rules, tokens)), ["token"], "inner"
    )
    normalized_url = when(
        col("address").contains("://"),
        concat(
            _extract_url_part(1),
            _extract_host(),
            _extract_url_part(3),
            _extract_url_part(4),
        ),
    ).otherwise(col("address"))
    precedence = struct(
        col("kind") == "site", length("rule"), "verdict", "rule", "kind"
    )
    best_matches = (
        candidates.filter(regexp_like(normalized_url, col("regex")))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
    )

    verdicts = urls.join(best_matches, "address", "left")
    joined = join_totals_salted(
        salted_pages, verdicts, ["address"], "pages", "page_id", "copy"
    )
    output_columns = {
        "host": _extract_host(),
        "path": _extract_url_part(3),
        "rule": col("best.rule"),
        "rule_kind": col("best.kind"),
        "verdict": coalesce("best.verdict", lit(default)),
    }
    return passthrough.restore(joined.withColumns(output_columns), *output_columns)


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token``, as counted in ``tokens``."""
    index_keys = when(size("tokens") > 0, col("tokens")).otherwise(
        array(lit(_WILDCARD_TOKEN))
    )
    rule_tokens = rules.select(
        "kind", "rule", "verdict", "regex", explode(index_keys).alias("token")
    )
    distinct_tokens = materialize(rule_tokens.select("token").distinct())
    matched_tokens = lookup_join(
        tokens.select("token"), distinct_tokens, ["token"], "inner"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        lookup_join(
            rule_tokens, materialize(matched_tokens.groupBy("token").count()), ["token"]
        )
        .groupBy("kind", "rule", "verdict", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract("address", _URL_PARTS_PATTERN, group_index)


def _extract_host() -> Column:
    return ascii_lower(_extract_url_part(2))
