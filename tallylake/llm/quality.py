"""An interpretable, rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Gradient-boosted trees are trained on text statistics. The path to each node is a candidate rule, and
L1-regularised logistic regression selects a sparse subset. The selected rules are compiled to one column
expression, so scoring is a single pass over the corpus, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import all_of, named
from tallylake.llm.examples import collect_training_arrays, sample_labelled_texts
from tallylake.llm.logistic import fit_logistic, probability, sigmoid
from tallylake.llm.rows import with_struct_fields
from tallylake.llm.text_statistics import STATISTICS, text_statistics

_LEARNING_RATE = 0.2
_FEATURE_FRACTION_PER_TREE = 0.5
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on statistics indexed by name: a struct column or a dict of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def log_odds(self, statistics: Column) -> Column:
        """Build the ensemble's log-odds expression over a struct of statistics."""
        terms = [F.lit(self.intercept)]
        for rule, weight in self.weights.items():
            terms.append(
                F.when(
                    all_of(condition.holds(statistics) for condition in rule), weight
                ).otherwise(0.0)
            )
        # Sum pairwise to keep the expression tree shallow regardless of the number of rules.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return terms[0]

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    num_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 1.0,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
) -> RuleEnsemble:
    """Learn rules of up to ``max_depth`` conditions from at most ``max_examples`` labelled documents.

    ``l1_penalty`` is relative to the log loss summed over all examples, and is scaled for each rule by the
    square root of its number of conditions. Null keys and labels are ignored, and duplicate keys count once.
    Single-class training data yields no rules, and an empty training set yields a score of 0.5 for every text.
    """
    examples = sample_labelled_texts(
        documents, labels, label_col, max_examples, key_col, text_col
    )
    matrix, targets = collect_training_arrays(
        with_struct_fields(examples, text_statistics(F.col("text"))),
        list(map(F.col, STATISTICS)),
    )
    statistics = dict(zip(STATISTICS, np.ascontiguousarray(matrix.T)))

    # Rules that match the same examples are identical features, so deduplicate them and keep the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _boosted_paths(statistics, targets, num_trees, max_depth), key=len
    ):
        rules_by_mask.setdefault(
            np.packbits(_rule_mask(rule, statistics)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    features = np.column_stack(
        [np.ones(len(targets), bool), *(_rule_mask(rule, statistics) for rule in rules)]
    )
    penalties = l1_penalty * np.sqrt([0, *map(len, rules)])
    intercept, *weights = fit_logistic(
        features, targets, penalties, 0.01, np.zeros(len(penalties))
    ).tolist()
    ranked_rules = sorted(zip(rules, weights), key=lambda pair: -abs(pair[1]))
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in ranked_rules if weight}
    )


def score_quality(
    documents: DataFrame, ensemble: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add the full text's ``statistics`` and a quality ``score`` from 0 (lowest) to 1 to every row.

    Null text is scored as empty text, whose statistics are all 0, and identical texts get the same score.
    Existing columns with the output names are replaced.
    """
    stats_df = with_struct_fields(
        documents, F.struct(text_statistics(named(text_col)).alias("statistics"))
    )
    return stats_df.withColumn(
        "score", probability(ensemble.log_odds(F.col("statistics")))
    )


def _rule_mask(rule: Rule, statistics: Statistics) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(statistics) for condition in rule])


def _boosted_paths(
    statistics: Statistics, labels: np.ndarray, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees, each on a random half of the features, and yield every non-root node's path."""
    rng = np.random.default_rng(0)
    log_odds = np.full(
        len(labels), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = rng.choice(
            STATISTICS,
            round(_FEATURE_FRACTION_PER_TREE * len(STATISTICS)),
            replace=False,
        ).tolist()
        nodes = [((), np.arange(len(labels)))]
        for path, rows in nodes:
            splits = [
                (
                    *_find_best_split(
                        statistics[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in (feature_subset if len(path) < max_depth else ())
            ]
            gain, threshold, name = max(splits, default=(0, None, None))
            if gain <= 0:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                nodes.append(
                    ((*path, condition), rows[condition.holds(statistics)[rows]])
                )
                # A later bound on the same statistic and direction is tighter, so it replaces the earlier one.
                yield tuple(
                    sorted({bound[:2]: bound for bound in (*path, condition)}.values())
                )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the second-order gain and threshold of the best binary split of these rows."""
    order = np.argsort(values)
    values = values[order]
    residuals = np.cumsum(residuals[order])
    hessians = np.cumsum(hessians[order])
    splits = np.flatnonzero(values[:-1] < values[1:])
    splits = splits[
        (splits >= _MIN_LEAF_ROWS - 1) & (splits < len(values) - _MIN_LEAF_ROWS)
    ]
    if not len(splits):
        return 0.0, 0.0

    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + 1)

    scores = score(residuals[splits], hessians[splits]) + score(
        residuals[-1] - residuals[splits], hessians[-1] - hessians[splits]
    )
    best = splits[scores.argmax()]
    return float(scores.max() - score(residuals[-1], hessians[-1])), float(
        values[best : best + 2].mean()
    )
