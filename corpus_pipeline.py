"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve their input columns, recomputing ``n_chars`` when the text changes. See each stage's
operator for how it handles nulls, empty and long texts, duplicate rows and empty tables. Input
columns whose names collide with an operator's output columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from claimcast.llm.exact_duplicates import mark_exact_duplicates
from claimcast.llm.frames import PassthroughColumns
from claimcast.llm.near_duplicates import drop_near_duplicates
from claimcast.llm.packing import pack_mixture
from claimcast.llm.quality_rules import apply_quality_rules
from claimcast.llm.queries import read_table
from claimcast.llm.repeated_passages import remove_repeated_passages
from claimcast.llm.text_statistics import WORD_PATTERN
from claimcast.llm.word_cache import resolve_tokenizer_path
from claimcast.sources.workspace import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate; drop short, repetitive and boilerplate-heavy documents."""
    passthrough = _build_carrier(docs)
    filtered_docs = apply_quality_rules(passthrough.rows).filter("kept")
    return passthrough.restore(_with_text(filtered_docs, col("clean_text")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID."""
    passthrough = _build_carrier(docs)
    return passthrough.restore(mark_exact_duplicates(passthrough.rows).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50+ bytes; drop documents that lose all their words.

    Null text is returned as an empty string.
    """
    passthrough = _build_carrier(docs)
    deduplicated_docs = remove_repeated_passages(
        passthrough.rows, min_bytes=50, whole_characters=True
    )
    cleaned_docs = _with_text(deduplicated_docs, col("kept_bytes").cast("string"))
    return passthrough.restore(
        cleaned_docs.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents into 1024-token sequences that each match the source mixture."""
    chunks = pack_mixture(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _build_carrier(docs: DataFrame) -> PassthroughColumns:
    return PassthroughColumns(docs, "doc_id", "text", "source", "n_chars")


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )
