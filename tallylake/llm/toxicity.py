"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Labelled data is used to learn additional insult words in any language, and to calibrate the mapping from
matched clause weights to a probability. Scoring is a single pass over the corpus, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import named
from tallylake.llm.abuse_grammar import (
    ALPHABET,
    CLAUSE_ENDS,
    TRIGGERS,
    WORD_CLASSES,
    Match,
    abuse_grammar,
    attribution_grammar,
)
from tallylake.llm.examples import collect_training_arrays, sample_labelled_texts
from tallylake.llm.logistic import fit_logistic, probability
from tallylake.llm.rows import with_struct_fields
from tallylake.llm.text import (
    Lexicon,
    Tokens,
    apply_in_slices,
    to_list_array,
    to_struct_array,
)
from tallylake.llm.transducers import ArcTable
from tallylake.operators.keyed import top_n_per_group

_MATCH_SCHEMA = "clauses array<struct<start: long, end: long, pattern: string, weight: double>>, n_tokens long"
_PUNCTUATION = frozenset(
    sign for name in ("line", "end", "pause", "quote") for sign in WORD_CLASSES[name]
)

# Minimum log-likelihood ratio, in nats, of a learned word's own toxic rate versus the corpus base rate.
_MIN_EVIDENCE = 8.0
_MIN_TOXIC_FRACTION = 0.6
_MAX_CANDIDATE_WORDS_PER_TEXT = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. The defaults use only the English grammar: one targeted insult or threat makes a text toxic."""

    learned_insults: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-3.0, 2.5, 0.0)
    """The intercept (log-odds with no match), then the coefficients for total clause weight and weight density."""


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_insults: int = 5_000,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Learn up to ``max_insults`` words and calibrate the score on at most ``max_examples`` labelled documents.

    Null keys and labels are ignored, and duplicate keys count once. The fewer the examples, the closer
    the result stays to the default model; with no examples, it equals the default.
    """
    examples = sample_labelled_texts(documents, labels, label, max_examples, key, text)
    insults = _learn_insult_words(examples, max_insults)
    features, is_toxic = collect_training_arrays(
        with_struct_fields(examples, _matched_clauses(F.col("text"), insults)),
        _features(),
    )
    prior = np.array(ToxicityModel().coefficients)
    coefficients = fit_logistic(
        features, is_toxic, lasso=np.zeros(len(prior)), ridge=0.5, prior=prior
    )
    return ToxicityModel(insults, tuple(coefficients.tolist()))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), text: str = "text"
) -> DataFrame:
    """Add the ``clauses`` matched in each row's full text, its ``n_tokens`` and a ``score`` from 0 to 1.

    Each clause has ``start`` and ``end`` code point offsets, its highest-weight ``pattern`` (e.g. "negated aimed
    insult") and the total ``weight`` of its matches. Null and empty texts score the same as any text without a
    match, and identical texts get identical scores. Input columns with the same names as the outputs are replaced.
    """
    matched = with_struct_fields(
        documents, _matched_clauses(named(text), model.learned_insults)
    )
    log_odds = sum(
        feature * weight for feature, weight in zip(_features(), model.coefficients)
    )
    return matched.withColumn("score", probability(log_odds))


def _features() -> list[Column]:
    total_weight = F.aggregate("clauses.weight", F.lit(0.0), lambda acc, x: acc + x)
    # Smooth the denominator so that a weak match in a very short text does not get a high density.
    per_hundred_tokens = 100 * total_weight / (F.col("n_tokens") + 100)
    return [F.lit(1.0), F.log1p(total_weight), F.log1p(per_hundred_tokens)]


def _learn_insult_words(examples: DataFrame, max_words: int) -> tuple[str, ...]:
    """Return words that occur mostly in toxic texts and too often to be chance, strongest evidence first.

    Near-duplicates of one toxic text would turn all of its rare words into false positives. Each text therefore
    votes only for its top candidates, and a word needs votes from at least half the toxic texts that contain it.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    distinct_texts = examples.groupBy("text").agg(
        F.min("key").alias("key"), F.max("label").alias("label")
    )
    base_rate = examples.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    occurrences = distinct_texts.select("key", "label", F.explode(words).alias("word"))

    toxic_rate = F.col("toxic") / F.col("texts")
    evidence = F.col("toxic") * F.log(toxic_rate / base_rate)
    evidence += F.zeroifnull(
        (F.col("texts") - F.col("toxic")) * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    candidates = (
        occurrences.groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .withColumn("evidence", evidence)
        .filter(
            (toxic_rate > max(base_rate, _MIN_TOXIC_FRACTION))
            & (F.col("evidence") >= _MIN_EVIDENCE)
        )
    )
    toxic_occurrences = occurrences.filter(F.col("label") == 1).join(candidates, "word")
    votes = top_n_per_group(
        toxic_occurrences,
        ["key"],
        [F.desc("evidence"), "word"],
        _MAX_CANDIDATE_WORDS_PER_TEXT,
    )
    selected_words = (
        votes.groupBy("word", "evidence", "toxic")
        .count()
        .filter(2 * F.col("count") >= F.col("toxic"))
    )
    return tuple(
        row.word
        for row in selected_words.orderBy(F.desc("evidence"), "word")
        .limit(max_words)
        .collect()
    )


def _is_punctuation(character: str) -> bool:
    return character in _PUNCTUATION


def _assign_run_ids(symbols: np.ndarray, *terminators: str) -> np.ndarray:
    """Return a run ID for each symbol, starting a new run after each terminator."""
    is_terminator = np.isin(ALPHABET, terminators).take(symbols)
    return np.cumsum(is_terminator) - is_terminator


def _matched_clauses(text: Column, learned_insults: tuple[str, ...]) -> Column:
    classes = {**WORD_CLASSES, "insult": [*WORD_CLASSES["insult"], *learned_insults]}
    lexicon = Lexicon(list(classes.values()), _is_punctuation)
    grammar = ArcTable(abuse_grammar(), ALPHABET)
    attribution = ArcTable(attribution_grammar(), ALPHABET)
    attributed_symbols = np.array(
        [ALPHABET.index(output) for output in attribution.outputs]
    )
    patterns = pa.array(map(str, grammar.outputs), pa.string())
    match_weights = grammar.weights * [
        isinstance(output, Match) for output in grammar.outputs
    ]

    def match_clauses(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts, _is_punctuation)
        symbols = lexicon.classes(tokens)
        line_ids = _assign_run_ids(symbols, "line")
        token_indices = np.flatnonzero(
            np.isin(line_ids, line_ids[np.isin(ALPHABET, TRIGGERS).take(symbols)])
        )
        arcs = grammar.path(
            attributed_symbols[attribution.path(symbols[token_indices][::-1])][::-1]
        )

        in_clause = ~np.isin(ALPHABET, CLAUSE_ENDS).take(symbols[token_indices])
        clause_ids = _assign_run_ids(symbols[token_indices], *CLAUSE_ENDS)[in_clause]
        token_indices = token_indices[in_clause]
        arcs = arcs[in_clause]
        _, starts, lengths = np.unique(
            clause_ids, return_index=True, return_counts=True
        )
        weights = np.add.reduceat(match_weights[arcs], starts)
        top_arcs = arcs[np.lexsort((-match_weights[arcs], clause_ids))[starts]]

        is_match = weights > 0
        first = token_indices[starts[is_match]]
        last = token_indices[(starts + lengths - 1)[is_match]]
        matches = to_struct_array(
            **tokens.spans(first, last),
            pattern=patterns.take(top_arcs[is_match]),
            weight=weights[is_match],
        )
        # Exclude the newline appended to each text from the token count.
        token_counts = np.bincount(tokens.owners, minlength=len(texts)) - 1
        return to_struct_array(
            clauses=to_list_array(matches, tokens.owners[first], len(texts)),
            n_tokens=token_counts,
        )

    return apply_in_slices(match_clauses, _MATCH_SCHEMA, text)
