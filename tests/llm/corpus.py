"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimcast.crosscheck import load_sql_statements
from tests.compare import assert_same_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two",
    "nul\x00inside and a no-break space, an em space and a next\u0085line",
    "ÉCOLE école 日本語のテキスト 🙂🙂🙂 é",
    "a" * 5000,
]

# Column names that may collide with those the operators create.
CONFLICTING_COLUMN_NAMES = [
    *(
        "kept",
        "KEEP_ID",
        "ids",
        "score",
        "to",
        "lane",
        "key",
        "size",
        "group",
        "count",
        "host",
    ),
    *("row_key", "spans", "n_words", "findings", "address", "carried_0", "odd.name"),
]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    padded_rows = [(*row, "site")[:3] for row in rows]
    rdd = spark.sparkContext.parallelize(padded_rows, num_partitions)
    return spark.createDataFrame(rdd, "doc_id long, text string, source string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(
        f"w{digits_to_letters(rng.randrange(vocabulary))}" for _ in range(num_words)
    )


def digits_to_letters(number: int) -> str:
    return str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def assert_matches_statement(actual: DataFrame, name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        assert_same_table(
            actual.toArrow(),
            connection.sql(load_sql_statements()[name]).to_arrow_table(),
        )
