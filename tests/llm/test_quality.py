import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm.logistic import fit_logistic, sigmoid
from tallylake.llm.quality import fit_quality_rules, score_quality
from tallylake.llm.queries import quality_scores
from tallylake.llm.tables import read_corpus
from tallylake.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
    create_df,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    stats_df = documents(spark, [None, "Go go now.\n#42\n\n#42", ""]).withColumn(
        "found", text_statistics(F.col("text"))
    )
    stats_by_id = collect_by_id(stats_df, "found")
    assert set(stats_by_id[0]) == set(stats_by_id[2]) == {0}
    char_counts = {
        "space": 5,
        "upper": 1,
        "lower": 6,
        "digit": 4,
        "punctuation": 1,
        "symbol": 2,
    }
    assert stats_by_id[1].asDict() == {
        "characters": 19,
        **{f"{name}_share": count / 19 for name, count in char_counts.items()},
        "words": 5,
        "bytes_per_word": 14 / 5,
        "short_word_share": 4 / 5,
        "distinct_word_share": 3 / 5,
        "top_word_share": 2 / 5,
        "stutter_share": 2 / 5,
        "words_per_line": 5 / 3,
        "distinct_line_share": 2 / 3,
    }


def test_lasso_satisfies_optimality_conditions_and_drops_noise_features():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 12)) < 0.5
    labels = (
        rng.random(3000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    weights = fit_logistic(features, labels, np.full(12, 30.0), 1e-6, np.zeros(12))
    gradient = features.T @ (labels - sigmoid(features @ weights))
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([30, -30], abs=0.5)
        and (np.abs(gradient[2:]) <= 30).all()
    )


def test_learns_conjunction_and_compiled_rules_match_python_evaluation(spark):
    texts = [generate_text(10 + i % 50, i) for i in range(200)]
    texts = [text.upper() if i % 3 else text for i, text in enumerate(texts)]
    is_high_quality = [
        not (text.isupper() and len(text.split()) > 30) for text in texts
    ]
    docs_df = documents(spark, texts)
    rules = fit_quality_rules(
        docs_df, create_df(spark, enumerate(map(int, is_high_quality)), LABELS_SCHEMA)
    )
    assert (
        len(next(iter(rules.weights))) == 2
        and len(rules.weights) < 10
        and " and " in str(rules)
    )
    for row in score_quality(docs_df, rules).collect():
        matched_weights = [
            weight
            for rule, weight in rules.weights.items()
            if all(condition.holds(row.statistics) for condition in rule)
        ]
        assert row.score == pytest.approx(
            sigmoid(rules.intercept + sum(matched_weights))
        )
        assert (row.score > 0.5) == is_high_quality[row.doc_id]


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scored_df = quality_scores(spark, large_dir)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scored_df.filter("held_out").join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.99 and positive_rate_by_label[0] < 0.03


def test_handles_edge_case_rows_and_single_class_labels(spark):
    edge_case_df = edge_case_documents(spark)
    rules = fit_quality_rules(
        edge_case_df,
        create_df(
            spark, [(0, 1), (1, None), (None, 0), (4, 1), (5, 1), (5, 1)], LABELS_SCHEMA
        ),
    )
    scored_rows = score_quality(edge_case_df, rules).select("score", "words").collect()
    assert not rules.weights and len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0.9 < row.score <= 1 and row.words == "mine" for row in scored_rows)


def test_empty_training_set_yields_neutral_scores(spark):
    rules = fit_quality_rules(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert collect_by_id(
        score_quality(documents(spark, [None, "some text"]), rules), "score"
    ) == {0: 0.5, 1: 0.5}
    assert score_quality(documents(spark, []), rules).isEmpty()
