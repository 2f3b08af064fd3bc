"""Compile URL rule lists into regular expressions and their required literal tokens.

Rules are DataFrames, so a list can have millions of entries. Site and pattern rules share the
schema ``kind``, ``rule``, ``verdict``, ``regex``, ``tokens``, and the filter accepts their union.
Rules with a null or empty pattern or host, or a verdict other than allow or block, are dropped.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    when,
)

_TOKEN_PATTERN = r"[a-z0-9]+"
# A token next to a wildcard may match only part of a URL token, so it cannot be an index key.
_WHOLE_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
_DOMAIN_ANCHOR_PATTERN = r"\A(?>.*?://)(?:[^/?#]*\.)?"
_HOST_END_PATTERN = r"(?![^/?#])"
_SEPARATOR_PATTERN = r"(?:[^\w.%-]|\z)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_tokens(text: Column) -> Column:
    """Extract the distinct ASCII alphanumeric tokens, lowercased."""
    return array_distinct(regexp_extract_all(ascii_lower(text), lit(_TOKEN_PATTERN), 0))


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``host``, ``path`` and ``verdict``.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the URL
    path. A null path is treated as empty and matches the whole site.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit("(?s)" + _DOMAIN_ANCHOR_PATTERN),
        _escape_regex(host),
        lit(_HOST_END_PATTERN),
        _escape_regex(path),
    )
    index_text = concat(host, lit(" "), path, lit("*"))
    return _build_rules(
        sites.filter(col("host") != ""), "site", concat(host, path), regex, index_text
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from rows of ``pattern`` and ``verdict``.

    A pattern matches anywhere in a URL, ignoring ASCII case. ``*`` matches any text and ``^``
    matches a separator or the end of the URL. A leading ``||`` anchors the pattern to the start of
    the host or one of its labels. A single ``|`` at either end anchors it to that end of the URL.
    """
    pattern = col("pattern")
    left_anchored = pattern.startswith("|")
    right_anchored = pattern.endswith("|")
    body = regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    wildcard_regex = replace(_escape_regex(body), lit(r"\*"), lit(".*"))
    start_anchor = when(pattern.startswith("||"), _DOMAIN_ANCHOR_PATTERN).when(
        left_anchored, r"\A"
    )
    body_regex = replace(wildcard_regex, lit(r"\^"), lit(_SEPARATOR_PATTERN))
    regex = concat_ws(
        "", lit("(?is)"), start_anchor, body_regex, when(right_anchored, r"\z")
    )
    index_text = concat_ws(
        "", when(~left_anchored, "*"), body, when(~right_anchored, "*")
    )
    return _build_rules(
        patterns.filter(pattern != ""), "pattern", pattern, regex, index_text
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _build_rules(
    df: DataFrame, kind: str, name: Column, regex: Column, index_text: Column
) -> DataFrame:
    tokens = regexp_extract_all(ascii_lower(index_text), lit(_WHOLE_TOKEN_PATTERN), 0)
    return df.filter(col("verdict").isin("allow", "block")).select(
        lit(kind).alias("kind"),
        name.alias("rule"),
        "verdict",
        regex.alias("regex"),
        array_distinct(tokens).alias("tokens"),
    )
