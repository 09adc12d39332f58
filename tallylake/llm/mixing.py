"""Mix a corpus to target weights using hierarchical budget allocation.

A token budget is allocated top-down over a tree, such as domain, language and source, in proportion to sibling
weights. A branch's shortfall is redistributed to its siblings first, and only their combined shortfall goes to
the siblings of an ancestor. Each leaf then fills its budget with full epochs plus a prefix of one more epoch
in seeded random order.

Only token counts are shuffled. Leaves are never sorted: a histogram finds the prefix cutoff for a leaf of any
size, and the documents are then filtered within their existing partitions.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallylake.functions.columns import named
from tallylake.llm.rows import carried, deterministic_uniform
from tallylake.session import collect_at_most, materialize
from tallylake.sources.tables import create_local_df

# Size limit for the tree, which is held in memory and broadcast. Exceeding it raises an error.
MAX_LEAVES = 200_000

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that assigns documents to branches, and the relative weights of siblings.

    ``weights`` is keyed by branch name, or by full path to override the weight under a specific parent.
    """

    name: Column | str
    weights: Mapping[str | None | Path, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight(self, path: Path) -> Fraction:
        return Fraction(
            self.weights.get(path, self.weights.get(path[-1], self.default_weight))
        )


def allocate_budget(
    budget: int, capacities: Mapping[Path, int], levels: Sequence[Level]
) -> dict[Path, int]:
    """Return an integer token allocation per leaf, summing to the lesser of the budget and the available capacity."""

    def has_nonzero_weight(leaf: Path) -> bool:
        return all(level.weight(leaf[:depth]) for depth, level in enumerate(levels, 1))

    budgets = {(): budget}
    for depth, level in enumerate(levels, 1):
        by_parent = defaultdict(lambda: defaultdict(int))
        for leaf in filter(has_nonzero_weight, sorted(capacities, key=repr)):
            by_parent[leaf[: depth - 1]][leaf[:depth]] += capacities[leaf]
        allocations = (
            _allocate_among_siblings(budgets[parent], children, level)
            for parent, children in by_parent.items()
        )
        budgets = {
            path: tokens
            for allocation in allocations
            for path, tokens in allocation.items()
        }
    return {
        leaf: min(capacity, budgets.get(leaf, 0))
        for leaf, capacity in capacities.items()
    }


def _allocate_among_siblings(
    budget: int, capacities: Mapping[Path, int], level: Level
) -> dict[Path, int]:
    """Allocate in ascending order of capacity-to-weight ratio, so unused budget goes to the remaining siblings."""
    allocations = {}
    remaining_weight = sum(map(level.weight, capacities))
    for path in sorted(
        capacities, key=lambda path: capacities[path] / level.weight(path)
    ):
        allocations[path] = min(
            capacities[path], math.ceil(budget * level.weight(path) / remaining_weight)
        )
        budget = budget - allocations[path]
        remaining_weight = remaining_weight - level.weight(path)
    return allocations


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+")))


def mix(
    documents: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    key_col: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """Return the sampled rows with all input columns and ``n_tokens``, once per zero-based ``epoch`` they appear in.

    The target size is ``budget`` tokens, or ``budget_share`` times the corpus total if it is unset, capped at
    ``max_epochs`` passes over the corpus. ``tokens`` defaults to the word count of ``text``. Documents are never
    truncated, so a leaf may exceed its budget by less than one document. Sampling depends on ``seed`` and the
    keys, not on partitioning.

    Null is a valid branch name. Rows without tokens, such as null and empty texts, are never sampled. Rows with
    the same key, including null, all count towards the budget and are sampled together. Empty input returns no
    rows, and existing ``n_tokens`` and ``epoch`` columns are overwritten.
    """
    level_cols = [
        named(level.name) if isinstance(level.name, str) else level.name
        for level in levels
    ]
    token_count = count_words(F.col("text")) if tokens is None else tokens
    candidates_df = documents.select(
        carried(documents, ("n_tokens", "epoch")),
        named(key_col).alias("key"),
        F.array(*(col.cast("string") for col in level_cols)).alias("leaf"),
        F.explode(F.array(token_count.cast("long"))).alias("n_tokens"),
    ).filter(F.col("n_tokens") > 0)

    counts_df = materialize(candidates_df.drop("row"))
    totals_df = counts_df.groupBy("leaf").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
    )
    leaves = {
        tuple(row.leaf): row
        for row in collect_at_most(
            totals_df, MAX_LEAVES, "leaves in the mixture's tree"
        )
    }
    if budget is None:
        budget = round(budget_share * sum(leaf.tokens for leaf in leaves.values()))
    budgets = allocate_budget(
        budget,
        {path: max_epochs * leaf.tokens for path, leaf in leaves.items()},
        levels,
    )
    plan_rows = [
        {
            "leaf": path,
            "whole_epochs": budgets[path] // leaf.tokens,
            "rest": budgets[path] % leaf.tokens,
            "bins": math.isqrt(leaf.documents),
        }
        for path, leaf in leaves.items()
    ]
    plan_df = create_local_df(
        documents.sparkSession,
        plan_rows,
        "leaf array<string>, whole_epochs int, rest long, bins long",
    )

    # Orders the documents within their leaf's final, partial epoch.
    sort_key = deterministic_uniform(seed, "whole_epochs", "key")
    cutoffs_df = _find_prefix_cutoffs(
        counts_df.join(F.broadcast(plan_df), "leaf").withColumn("place", sort_key)
    )
    num_epochs = F.col("whole_epochs") + F.when(
        sort_key <= F.col("last_place"), 1
    ).otherwise(0)
    return (
        candidates_df.join(
            F.broadcast(materialize(plan_df.join(cutoffs_df, "leaf", "left"))), "leaf"
        )
        .filter(num_epochs > 0)
        .select(
            "row.*",
            "n_tokens",
            F.explode(F.sequence(F.lit(0), num_epochs - 1)).alias("epoch"),
        )
    )


def _find_prefix_cutoffs(counts_df: DataFrame) -> DataFrame:
    """Return each leaf's cutoff, ``last_place``: the end of the shortest prefix with at least ``rest`` tokens.

    Finds the histogram bin containing the cutoff, then the exact position within that bin. For a leaf of
    n documents, each of the two cumulative sums covers about sqrt(n) rows.
    """

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals_df = df.groupBy("leaf", "rest", order_col).agg(
            F.sum("n_tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy(order_col)
        ) - F.col("tokens")
        remaining_df = totals_df.withColumn("rest", F.col("rest") - preceding_tokens)
        return remaining_df.filter(F.col("rest").between(1, F.col("tokens"))).select(
            "leaf", order_col, "rest"
        )

    binned_df = counts_df.withColumn("bin", F.floor(F.col("place") * F.col("bins")))
    cutoff_bin_df = binned_df.drop("rest").join(
        F.broadcast(find_cutoff(binned_df, "bin")), ["leaf", "bin"]
    )
    return find_cutoff(cutoff_bin_df, "place").select(
        "leaf", F.col("place").alias("last_place")
    )
