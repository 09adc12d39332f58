"""Bounded samples for model training. Rows are sampled by key hash, so only the sampled texts are shuffled."""

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import named
from tallylake.llm.rows import deterministic_uniform
from tallylake.session import materialize, materialize_with_metrics


def sampling_order(key: str) -> Column:
    return deterministic_uniform(0, key)


def is_sample_candidate(key: str, sample_size: int, row_count: Column | int) -> Column:
    """Match the first rows in sampling order, with a safety margin over ``sample_size``, to avoid sorting all rows."""
    return sampling_order(key) * row_count < 2 * sample_size + 100


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    sample_size: int,
    key: str,
    text: str,
) -> DataFrame:
    """Return ``key``, ``text`` and ``label`` for up to ``sample_size`` labelled documents with the smallest hashes.

    Null keys and labels other than 0 and 1 are ignored. Duplicate keys resolve to their maximum label and text.
    """
    texts = documents.select(
        named(key).alias("key"), F.coalesce(named(text), F.lit("")).alias("text")
    )
    numeric_labels = labels.select(
        named(key).alias("key"), named(label).try_cast("double").alias("label")
    )
    valid_labels = numeric_labels.filter(F.col("label").isin(0, 1)).join(
        texts.select("key").distinct(), "key", "left_semi"
    )
    valid_labels, row_count = materialize_with_metrics(
        valid_labels.groupBy("key").agg(F.max("label").alias("label")), F.count("*")
    )
    sampled_labels = (
        valid_labels.filter(is_sample_candidate("key", sample_size, row_count))
        .orderBy(sampling_order("key"), "key")
        .limit(sample_size)
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.max("text").alias("text"))
    )
    return materialize(sample)


def collect_training_arrays(
    examples: DataFrame, features: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample's feature matrix and labels, sorted by key so the order is independent of partitioning."""
    feature_columns = [
        feature.cast("double").alias(f"feature_{i}")
        for i, feature in enumerate(features)
    ]
    table = examples.select("key", "label", *feature_columns).toArrow().sort_by("key")
    return (
        np.column_stack([column.to_numpy() for column in table.columns[2:]]),
        table["label"].to_numpy(),
    )
