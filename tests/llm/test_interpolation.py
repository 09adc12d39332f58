import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallylake.llm.interpolation import score_texts
from tallylake.llm.ngram_counts import pack_integers, unpacked
from tallylake.llm.queries import language_model_scores
from tallylake.llm.tables import read_corpus
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
)


class ReferenceTrigramModel:
    """Pure-Python reference implementation of the interpolated trigram model."""

    def __init__(self, texts):
        self.grams = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.trigrams(text)
            for n in (1, 2, 3)
        )
        self.contexts = Counter()
        for ngram, count in self.grams.items():
            self.contexts[ngram[:-1]] += count
        self.words = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    @staticmethod
    def trigrams(text):
        tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram, weights):
        interpolated = 1 / (len(self.words) + 1)
        for n in (1, 2, 3):
            if context_count := self.contexts[ngram[-n:-1]]:
                weight = weights[n - 1][context_count.bit_length()]
                interpolated = (
                    weight * self.grams[ngram[-n:]] / context_count
                    + (1 - weight) * interpolated
                )
        return interpolated

    def score(self, text, weights):
        return sum(
            math.log10(self.probability(ngram, weights))
            for ngram in self.trigrams(text)
        )

    def counts(self, text):
        unigram_counts = [self.grams[ngram[-1:]] for ngram in self.trigrams(text)]
        total_tokens = self.contexts[()]
        baseline_score = sum(
            math.log10((count + 1) / (total_tokens + len(self.words) + 1))
            for count in unigram_counts
        )
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            total_tokens,
            baseline_score,
        )


TEXTS = [generate_text(i % 90, i).title() + " ka ru mi" * (i % 3) for i in range(300)]


@pytest.fixture(scope="module")
def scored(spark):
    return score_texts(
        documents(spark, TEXTS),
        F.col("doc_id") < 250,
        deleted_one_in=4,
        block_bytes=5000,
    )


@pytest.mark.parametrize("values", [[], [0], [255, 256], [2**63 - 1, 5]])
def test_integer_packing_round_trips(values):
    assert (
        unpacked(pa.scalar(pack_integers(np.array(values, np.int64)))).tolist()
        == values
    )


def test_scores_match_reference_model(scored):
    model = ReferenceTrigramModel(TEXTS[:250])
    expected = [
        (doc_id, *model.counts(text), model.score(text, scored.weights))
        for doc_id, text in enumerate(TEXTS)
    ]
    assert_same_rows(collect_tuples(scored.scores), expected)
    for context in [
        ("start", "start"),
        (b"ka", b"ru"),
        (b"unseen", b"ka"),
        (b"ka", b"unseen"),
    ]:
        probabilities = (
            model.probability((*context, word), scored.weights)
            for word in [*model.words, b"unseen"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_interpolation_weights_maximise_held_out_likelihood(scored):
    held_out_texts = [
        text for text in TEXTS[:250] if xxhash.xxh64_intdigest(text, 42) % 4 == 0
    ]
    model = ReferenceTrigramModel(
        [text for text in TEXTS[:250] if text not in held_out_texts]
    )

    def log_likelihood(weights):
        return sum(model.score(text, weights) for text in held_out_texts)

    fitted_log_likelihood = log_likelihood(scored.weights)
    assert len(np.unique(scored.weights[1].round(2))) > 3
    for perturbation in np.vstack([np.eye(3), -np.eye(3)]) / 10:
        assert (
            log_likelihood((scored.weights + perturbation[:, None]).clip(0.001, 0.999))
            < fitted_log_likelihood
        )


def test_language_model_scores_has_exact_counts_and_beats_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = collect_by_id(read_corpus(spark, data_dir, "documents"), "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceTrigramModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    actual = collect_tuples(language_model_scores(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in actual],
        [
            (doc_id, doc_id in held_out_ids, *model.counts(texts[doc_id]))
            for doc_id in texts
        ],
    )
    assert (
        np.mean(
            [
                score > baseline_score
                for _, is_held_out, *_, baseline_score, score in actual
                if is_held_out
            ]
        )
        > 0.9
    )


def test_edge_case_scores_match_reference_model(spark):
    result = score_texts(edge_case_documents(spark), F.col("doc_id") != 4)
    model = ReferenceTrigramModel(
        text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id not in (4, None)
    )
    expected = [
        (doc_id, *model.counts(text), model.score(text, result.weights))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_tuples(result.scores), expected)


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    assert collect_tuples(
        score_texts(documents(spark, ["a b"]), F.lit(False), order=2).scores
    ) == [(0, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(documents(spark, []), F.lit(True), order=1).scores.isEmpty()
