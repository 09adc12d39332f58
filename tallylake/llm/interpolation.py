"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Starting from the uniform distribution, each order interpolates its maximum-likelihood estimate with the order below:

    P_n(word | context) = lambda * count(context, word) / count(context) + (1 - lambda) * P_n-1(word | shorter context)

The weight lambda depends on the order and the context count's bucket, and is 0 for an unseen context. The weights
are learned by expectation-maximisation (EM) on training texts that are held out ("deleted") from the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import named
from tallylake.llm.ngram_counts import (
    TokenCounts,
    iter_rows,
    frugally,
    count_ngrams,
    unpacked,
)
from tallylake.session import materialize

# Bucket b holds the context counts with bit length b.
_NUM_BUCKETS = 65
# Held-out tokens are binned by likelihood ratio in steps of 2%, which bounds EM's memory use.
_STEPS_PER_DOUBLING = 32
_DOUBLINGS = 48
_RATIO_STEPS = 2 * _DOUBLINGS * _STEPS_PER_DOUBLING + 1
# EM stops when a pass over all orders improves the per-token log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ScoredTexts:
    scores: DataFrame
    weights: np.ndarray
    """Interpolation weights, indexed by order (unigrams first) and by the bit length of the context count."""


def score_texts(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_one_in: int = 20,
    block_bytes: int = 8 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> ScoredTexts:
    """Train a model on all rows matching ``is_training``, then score the full text of every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. About one training text in
    ``deleted_one_in`` is held out to tune the weights. Duplicates land in the same split, and the final counts
    include the held-out texts.

    Each input row yields its ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one unigrams) and ``score`` (under the model). Null text is treated
    as empty and has only the end token. Duplicate rows are counted and scored each time, a null condition
    is treated as false, and other columns are ignored. Without training texts, both scores are 0.
    """
    text_or_empty = F.coalesce(named(text), F.lit(""))
    in_training_set = F.coalesce(is_training, F.lit(False))
    is_held_out = in_training_set & (
        F.pmod(F.xxhash64(text_or_empty), F.lit(deleted_one_in)) == 0
    )
    texts = documents.select(
        named(key), text_or_empty, in_training_set, is_held_out
    ).toDF("key", "text", "is_training", "is_deleted")
    counts = count_ngrams(texts, order, block_bytes)
    num_tokens = counts.training_tokens
    vocab_size = counts.vocabulary
    with frugally(documents.sparkSession):
        weights = _learn_weights(counts, order)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            estimates = _TokenEstimates(block, num_tokens, vocab_size)
            per_token = {
                "n_known": (estimates.word_counts > 0).astype(np.int64),
                "base_score": np.log10(
                    (estimates.word_counts + 1) / (num_tokens + vocab_size + 1)
                ),
                "score": np.log10(estimates.probabilities(weights)),
            }
            per_text = {
                name: np.add.reduceat(values, estimates.firsts)
                for name, values in per_token.items()
            }
            yield pa.record_batch(
                {"key": block["keys"].values, "n_tokens": estimates.lengths} | per_text
            )

    key_type = texts.schema["key"].dataType.simpleString()
    scores = counts.blocks.filter(~F.col("is_deleted")).mapInArrow(
        score_partition,
        f"key {key_type}, n_tokens long, n_known long, base_score double, score double",
    )
    train_tokens = F.lit(num_tokens).cast("long").alias("train_tokens")
    columns = [
        F.col("key").alias(key),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    with frugally(documents.sparkSession):
        return ScoredTexts(materialize(scores.select(columns)), weights)


class _TokenEstimates:
    """Maximum-likelihood estimates and context-count buckets for each token in a block, at every n-gram order."""

    def __init__(self, block: pa.StructScalar, training_tokens: int, vocab_size: int):
        self.lengths = unpacked(block["lengths"])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.word_counts = unpacked(block["counts"][0])
        self.estimates = []
        self.buckets = []
        self._uniform = 1 / (vocab_size + 1)
        context_counts = np.full(len(self.word_counts), training_tokens)
        for counts in map(unpacked, block["counts"]):
            self.estimates.append(counts / np.maximum(context_counts, 1))
            self.buckets.append(np.frexp(context_counts)[1].astype(np.int8))
            # A context is the n-gram ending one token earlier. Start tokens occur once per text, like the end token.
            context_counts = np.roll(counts, 1)
            context_counts[self.firsts] = self.word_counts[-1]

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        interpolated = np.full(len(self.word_counts), self._uniform)
        for bucket_weights, estimates, buckets in zip(
            weights, self.estimates, self.buckets
        ):
            interpolated += bucket_weights.take(buckets) * (estimates - interpolated)
        return interpolated


def _learn_weights(counts: TokenCounts, order: int) -> np.ndarray:
    """Run EM on each order's weights in turn, holding the others fixed, until the held-out log-likelihood converges."""
    weights = np.full((order, _NUM_BUCKETS), 0.5)
    weights[:, 0] = 0
    gain = np.inf if counts.deleted_tokens else 0
    while gain > _CONVERGENCE_TOLERANCE * counts.deleted_tokens:
        gain = 0
        for order_index in range(order):
            bins = _likelihood_ratios(counts, weights, order_index)
            if len(bins):
                buckets, token_counts, ratios = (
                    bins[name].to_numpy() for name in ("bucket", "tokens", "ratio")
                )
                old_weights, weights[order_index] = weights[
                    order_index, buckets
                ], _expectation_maximisation(buckets, token_counts, ratios)
                gain += token_counts @ (
                    np.log1p(weights[order_index, buckets] * (ratios - 1))
                    - np.log1p(old_weights * (ratios - 1))
                )
    return weights


def _likelihood_ratios(
    counts: TokenCounts, weights: np.ndarray, order_index: int
) -> pa.Table:
    """Bin held-out ``tokens`` by ``bucket`` and by their likelihood ``ratio`` with this order's weight at 1 versus 0."""
    retained_tokens = counts.training_tokens - counts.deleted_tokens
    vocab_size = counts.vocabulary
    is_current_order = np.arange(len(weights))[:, None] == order_index
    weights_at_one = np.where(is_current_order, 1, weights)
    weights_at_zero = np.where(is_current_order, 0, weights)

    def bin_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            estimates = _TokenEstimates(block, retained_tokens, vocab_size)
            ratios = estimates.probabilities(weights_at_one) / estimates.probabilities(
                weights_at_zero
            )
            shifted_log_ratios = (
                np.log2(ratios.clip(2.0**-_DOUBLINGS, 2.0**_DOUBLINGS)) + _DOUBLINGS
            )
            bin_ids = estimates.buckets[order_index].astype(int) * _RATIO_STEPS + (
                shifted_log_ratios * _STEPS_PER_DOUBLING
            ).astype(int)
            token_counts = np.bincount(bin_ids)
            ratio_sums = np.bincount(bin_ids, ratios)
            nonempty_bins = np.flatnonzero(token_counts)
            yield pa.record_batch(
                {
                    "cell": nonempty_bins,
                    "tokens": token_counts[nonempty_bins],
                    "ratios": ratio_sums[nonempty_bins],
                }
            )

    bins = (
        counts.blocks.filter("is_deleted")
        .drop("keys")
        .mapInArrow(bin_ratios, "cell long, tokens long, ratios double")
    )
    total_tokens = F.sum("tokens")
    bins = bins.groupBy("cell").agg(
        total_tokens.alias("tokens"), (F.sum("ratios") / total_tokens).alias("ratio")
    )
    return (
        bins.withColumn("bucket", F.floor(F.col("cell") / _RATIO_STEPS))
        .filter("bucket > 0")
        .toArrow()
    )


def _expectation_maximisation(
    buckets: np.ndarray, token_counts: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Fit one order's weights. Pseudocounts of 0.5 keep them in (0, 1); empty buckets are interpolated from neighbours."""
    bucket_sizes = np.bincount(buckets, token_counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    max_change = 1.0
    while max_change > 1e-7:
        responsibilities = (
            weights[buckets] * ratios / (1 + weights[buckets] * (ratios - 1))
        )
        new_weights = (
            np.bincount(buckets, token_counts * responsibilities, _NUM_BUCKETS) + 0.5
        ) / (bucket_sizes + 1)
        weights, max_change = new_weights, np.abs(new_weights - weights).max()
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    return np.append(
        0,
        np.interp(
            np.arange(1, _NUM_BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        ),
    )
