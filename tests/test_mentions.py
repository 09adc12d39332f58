"""Test entity name matching in questions. The questions are synthetic test data."""

import re

from tallylake.operators.mentions import match_exact_names
from tallylake.sources.tables import create_local_df
from tests.helpers import settings, table, collect_tuples


def match_product_mentions(spark, texts, names):
    questions = [
        {"question_id": i, "tenant_id": "acme", "question": text}
        for i, text in enumerate(texts)
    ]
    vocabulary = [
        {"tenant_id": "acme", "kind": "product", "value": name} for name in names
    ]
    vocabulary.append({"tenant_id": "globex", "kind": "product", "value": "ab-2"})
    vocabulary_df = create_local_df(
        spark, vocabulary, "tenant_id string, kind string, value string"
    )
    return match_exact_names(table(spark, "questions", questions), vocabulary_df)


def test_question_tokens_and_token_arrays_are_not_shuffle_keys(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        match_product_mentions(spark, ["Is AB-1 low?"], ["AB-1"]).explain()
    shuffle_keys = " ".join(
        re.findall(r"Exchange hashpartitioning\(.*", capsys.readouterr().out)
    )
    assert "phrase#" in shuffle_keys
    assert "word#" not in shuffle_keys and "passage#" not in shuffle_keys


def test_matches_only_whole_names_despite_shared_prefixes(spark):
    names = [
        "AB-1",
        "ab-1",
        "AB-12",
        "far",
        "far isles",
        "far isles east",
        " pad",
        "ko'ruva",
        "?",
        "",
        "在庫",
    ]
    texts = [
        None,
        "",
        "ab-1",
        "AB-2, AB-1 and AB-1 again?",
        "xAB-1 AB-1x AB-123 ab-12 ?",
        "far far isles",
        "far  isles, fan isles, far isles eastern",
        "a pad,\n pad",
        "KO'RUVA の在庫",
    ]

    def is_mentioned(name, text):
        return (
            name
            and text
            and re.search(
                f"(?<![a-z0-9-]){re.escape(name.lower())}(?![a-z0-9-])", text.lower()
            )
        )

    expected = [
        (i, sorted(name for name in names if is_mentioned(name, text)))
        for i, text in enumerate(texts)
    ]
    assert (
        collect_tuples(
            match_product_mentions(spark, texts, names), "question_id", "product_skus"
        )
        == expected
    )
