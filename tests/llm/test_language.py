import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylake.llm.language import NgramHasher, fit_language_model, identify_language
from tallylake.llm.queries import document_languages
from tallylake.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
    create_df,
)

EXAMPLES_SCHEMA = "doc_id long, text string, lang string"


def grams(text: str, longest: int = 4) -> set[str]:
    padded_text = " " * longest + re.sub(r"[\W\d_]+", " ", text.lower() + " ").lstrip()
    return {
        padded_text[end - n : end]
        for end in range(longest + 1, len(padded_text) + 1)
        for n in range(1, longest + 1)
    }


def kernel(left: list[str], right: list[str]) -> np.ndarray:
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(grams, right)]
            for a in map(grams, left)
        ]
    )


def test_presence_vectors_count_shared_ngrams_regardless_of_adjacent_texts():
    texts = ["Abab, ÄB!", None, "", "7", "ba  ab", "abab äb"] * 4
    features = np.vstack(list(NgramHasher(bits=20).presence(pa.array(texts))))
    assert (features @ features.T).tolist() == [
        [len(grams(a or "") & grams(b or "")) for b in texts] for a in texts
    ]


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    examples = [
        (doc_id, generate_text(6, doc_id, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 5)
    ]
    train_texts = [row[1] for row in examples]
    test_texts = [generate_text(5, "new", lang) for lang in SYLLABLES]
    targets = np.array([[row[2] == lang for lang in SYLLABLES] for row in examples])
    expected = kernel(test_texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)), targets
    )
    model = fit_language_model(
        create_df(spark, examples, EXAMPLES_SCHEMA),
        ridge=0.1,
        spectrum=NgramHasher(bits=18),
    )
    predictions = (
        identify_language(documents(spark, test_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)
    assert [row.score for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=0.01
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    predictions_df = document_languages(spark, data_dir)
    assert predictions_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    held_out_df = predictions_df.filter("held_out").join(
        read_corpus(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.99
    )


def test_handles_edge_case_rows_and_unknown_scripts(spark):
    edge_case_df = edge_case_documents(spark)
    model = fit_language_model(edge_case_df)
    predictions = (
        identify_language(edge_case_df, model)
        .select("doc_id", "lang_pred", "score", "row")
        .collect()
    )
    assert model.languages == ("ar", "bo") and len(predictions) == len(EDGE_CASE_ROWS)
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {0, 1, 2, 3}
    assert {
        row.doc_id for row in predictions if row.lang_pred == "ar" and row.score > 0.9
    } == {4, 5, 6}
    assert all(0 <= row.score <= 1 and row.row == "mine" for row in predictions)
    assert (
        collect_by_id(
            identify_language(documents(spark, ["совсем другой язык"]), model), "score"
        )[0]
        < 0.1
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_by_id(
        identify_language(documents(spark, ["some text"]), model), "lang_pred"
    ) == {0: "und"}
    assert identify_language(documents(spark, []), model).isEmpty()
