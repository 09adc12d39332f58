from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.llm.mixing import Level, allocate_budget, mix
from tallylake.llm.queries import source_mixture
from tallylake.llm.recipe import DOMAIN_WEIGHTS
from tallylake.llm.rows import deterministic_uniform
from tests.helpers import collect_tuples
from tests.llm.corpus import documents, edge_case_documents, create_df

LEVELS = [Level("lang", {"en": 3}), Level("source")]


@pytest.mark.parametrize(
    "supplies, expected",
    [
        ((900, 900, 900), (150, 150, 100)),
        ((20, 900, 900), (20, 280, 100)),
        ((20, 200, 900), (20, 200, 180)),
        ((20, 30, 40), (20, 30, 40)),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_other_branches(
    supplies, expected
):
    leaves = [("en", "a"), ("en", "b"), ("fr", "a")]
    assert allocate_budget(400, dict(zip(leaves, supplies)), LEVELS) == dict(
        zip(leaves, expected)
    )


def test_budgets_are_integers_and_zero_weight_branch_gets_no_budget():
    levels = [Level("lang"), Level("source", {"spam": 0, ("fr", "spam"): 1})]
    budgets = allocate_budget(
        100,
        {("en", "spam"): 500, ("fr", "spam"): 500, ("fr", "a"): 500, ("fr", None): 500},
        levels,
    )
    assert budgets["en", "spam"] == 0 and sorted(budgets.values()) == [0, 33, 33, 34]
    with pytest.raises(ValueError, match="not negative"):
        Level("lang", {"en": -1})


def test_fills_each_leaf_budget_from_shuffled_epochs_in_order(spark):
    leaves = [("en", "hot")] * 12 + [
        ("en", "rare"),
        ("fr", "a"),
        ("fr", "a"),
        ("fr", "b"),
        (None, None),
    ]
    records = [
        (doc_id, *leaves[doc_id % 17], 1 + doc_id * 7 % 23) for doc_id in range(900)
    ]
    docs_df = create_df(
        spark, records, "doc_id long, lang string, source string, size long"
    )
    available_tokens = Counter()
    for _, lang, source, size in records:
        available_tokens[lang, source] += 3 * size
    shuffled_epochs = [
        docs_df.orderBy(deterministic_uniform(7, F.lit(epoch), "doc_id")).collect()
        for epoch in range(3)
    ]
    remaining_budget = allocate_budget(9000, available_tokens, LEVELS)
    expected = []
    for epoch, epoch_rows in enumerate(shuffled_epochs):
        for row in epoch_rows:
            if remaining_budget[row.lang, row.source] > 0:
                remaining_budget[row.lang, row.source] -= row.size
                expected.append((row.doc_id, epoch))
    mixture_df = mix(
        docs_df.repartition(5),
        LEVELS,
        budget=9000,
        max_epochs=3,
        seed=7,
        tokens=F.col("size"),
    )
    assert collect_tuples(mixture_df, "doc_id", "epoch") == sorted(expected)


def test_source_mixture_matches_domain_weights(spark, large_dir):
    tokens_by_domain = dict(
        source_mixture(spark, large_dir).groupBy("domain").sum("n_tokens").collect()
    )
    percentages = {
        domain: 100 * count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert percentages == pytest.approx(DOMAIN_WEIGHTS, abs=1)


def test_full_budget_retains_all_edge_case_rows_with_tokens(spark):
    mixture_df = mix(edge_case_documents(spark), LEVELS)
    assert collect_tuples(mixture_df, "doc_id", "n_tokens", "epoch", "leaf") == [
        (doc_id, n_tokens, 0, "mine")
        for doc_id, n_tokens in [
            (None, 40),
            (3, 6),
            (4, 150_000),
            (5, 60),
            (5, 60),
            (6, 60),
            (7, 1),
            (8, 35),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), LEVELS, budget=100).isEmpty()
