"""Helpers for building small test corpora. All text built here is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallylake.sources.tables import as_struct, create_local_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ar": "ka ru mi to ne sa ko ri".split(),
    "bo": "bel dor fen gul hob wel dun".split(),
    "ce": "źy čo šé ĳu pæ vø".split(),
}

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "row key id score Label count rank shard slot epoch n_tokens leaf range part bytes fingerprint component_id "
    "clauses statistics lang_pred document window host shape slots cell point length is_training words"
).split()


def generate_text(num_words: int, seed: object, language: str = "ar") -> str:
    rng = random.Random(repr(seed))
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = as_struct(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = (
        {"doc_id": doc_id, "text": text, "lang": "ar", "source": "src1"}
        for doc_id, text in enumerate(texts)
    )
    return create_local_df(spark, rows, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_NAMES, "odd.name"]}
    )


EDGE_CASE_ROWS = [
    (0, None, "ar", "src1", None),
    (1, "", None, "src1", 0),
    (2, " \t\n", "ar", None, 3),
    (3, "12 + 34 = 46 !!!", "ar", "src1", 16),
    (4, generate_text(150_000, "long"), "ar", "src1", None),
    (5, generate_text(60, "twice"), "ar", "src2", None),
    (5, generate_text(60, "twice"), "ar", "src2", None),
    (6, generate_text(60, "twice"), "ar", "src2", None),
    (7, "x" * 50_000, None, None, None),
    (8, "\0 naïve 😀 漢字 İ " + generate_text(30, 8, "bo"), "bo", "src9", None),
    (None, generate_text(40, "no id", "bo"), "bo", "src9", None),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, empty and very long texts, duplicates, and colliding column names."""
    return with_clashing_columns(create_df(spark, EDGE_CASE_ROWS, SCHEMAS["documents"]))


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return dict(df.select(key, column).collect())
