"""Report queries that run each operator with production settings over a full corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size, when

from claimcast.llm import byte_bpe
from claimcast.llm.exact_duplicates import mark_exact_duplicates
from claimcast.llm.frames import create_literal_df
from claimcast.llm.license_model import train_license_model
from claimcast.llm.license_scan import scan_licenses
from claimcast.llm.near_duplicates import cluster_near_duplicates
from claimcast.llm.packing import pack_mixture
from claimcast.llm.quality_rules import apply_quality_rules
from claimcast.llm.repeated_passages import remove_repeated_passages
from claimcast.llm.text_statistics import STATISTIC_NAMES
from claimcast.llm.toxicity import score_toxicity, train_toxicity_model
from claimcast.llm.url_filter import filter_urls
from claimcast.llm.url_rules import compile_pattern_rules, compile_site_rules
from claimcast.llm.word_cache import resolve_tokenizer_path

# Site-level allow and block rules as (host, path, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# URL patterns that rarely yield usable text: spam, gambling, ads, logins and downloads.
BLOCKED_PATTERNS = [
    "||spam-",
    "||*-pills.",
    "||casino-",
    "||*-casino.",
    "||ads.",
    "||adserver.",
    "/banner/*.gif^",
    "/wp-login.php^",
    "/cart^",
    "^sessionid=",
    ".exe|",
    ".apk|",
]

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def near_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents with at least 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, location, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, min_percent=90)


def token_round_trip(
    spark: SparkSession, location: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    )
    docs = read_table(spark, location, "documents")
    return byte_bpe.round_trip(docs, byte_bpe.serialize_model(ranks)).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, location: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each piece's position in 1024-token sequences that match the corpus source mixture."""
    docs = read_table(spark, location, "documents")
    return pack_mixture(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's verdict and the site ``rule`` or ``pattern`` that determined it."""
    sites = create_literal_df(
        spark, SITE_RULES, "host string, path string, verdict string"
    )
    blocked = [(pattern, "block") for pattern in BLOCKED_PATTERNS]
    patterns = create_literal_df(spark, blocked, "pattern string, verdict string")
    rules = compile_site_rules(sites).unionByName(compile_pattern_rules(patterns))
    return filter_urls(read_table(spark, location, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        when(col("rule_kind") == "site", col("rule")).alias("rule"),
        "verdict",
        when(col("rule_kind") == "pattern", col("rule")).alias("pattern"),
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's text statistics, boilerplate share and quality flags."""
    return apply_quality_rules(read_table(spark, location, "documents")).select(
        "doc_id",
        *STATISTIC_NAMES,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_share",
    )


def repeated_passage_report(spark: SparkSession, location: str) -> DataFrame:
    """Report per-document removals of passages of at least 50 bytes found in earlier documents."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's license family and the paragraphs that state it."""
    docs = read_table(spark, location, "documents")
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id", "license", "probability", "similarity", "findings"
    )


def exact_duplicate_owners(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication."""
    return mark_exact_duplicates(read_table(spark, location, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` third's labels."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, location, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, location, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )
