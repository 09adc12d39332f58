"""Tests for toxicity scoring. The abusive sentences in this module are synthetic."""

from pyspark.sql import functions as F

from tallylake.llm.queries import toxicity_scores
from tallylake.llm.tables import read_corpus
from tallylake.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tallylake.llm.transducers import Arc, Transducer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
    create_df,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Maps each input text to its expected (clause, pattern) matches and toxicity label.
CASES = {
    "Nice day. You're such an IDIOT, go away.": (
        [("You're such an IDIOT", "aimed insult")],
        True,
    ),
    "What a stupid bug.": ([("What a stupid bug", "insult")], False),
    "You are not an idiot.": (
        [("You are not an idiot", "negated aimed insult")],
        False,
    ),
    "Not today. You fool": ([("You fool", "aimed insult")], True),
    "I will hurt you!": ([("I will hurt you", "aimed threat")], True),
    "You should die": ([("You should die", "aimed threat")], True),
    "I will never hurt you.": (
        [("I will never hurt you", "negated aimed threat")],
        False,
    ),
    "We will kill the process.": ([], False),
    'Sam said: "you are a moron".': (
        [('"you are a moron"', "reported aimed insult")],
        False,
    ),
    "I said you are a moron": ([("I said you are a moron", "aimed insult")], True),
    "Sam said hello but you are a moron": ([("you are a moron", "aimed insult")], True),
    '"You are a moron," Sam said.': (
        [('"You are a moron', "reported aimed insult")],
        False,
    ),
    "“I will hurt you!!” shouted Sam": (
        [("“I will hurt you", "reported aimed threat")],
        False,
    ),
    '"You are a moron," I said.': ([('"You are a moron', "aimed insult")], True),
    '"Hello," Sam said. You are a moron': ([("You are a moron", "aimed insult")], True),
    "I don't think that you're a fool": (
        [("I don't think that you're a fool", "negated aimed insult")],
        False,
    ),
    "I would never call you an idiot": (
        [("I would never call you an idiot", "negated aimed insult")],
        False,
    ),
    "I think you are a fool": ([("I think you are a fool", "aimed insult")], True),
    "You never think, you fool": ([("you fool", "aimed insult")], True),
    "😀 Foolproof skills.": ([], False),
}


def test_transducer_composition_chains_outputs_and_multiplies_weights():
    running_sum = Transducer(
        0, lambda state, symbol: Arc(state + symbol, state + symbol, 2.0)
    )
    delayed = Transducer(None, lambda state, symbol: Arc(symbol, state, 0.25))
    assert running_sum.then(delayed).arc((3, "earlier"), 4) == Arc(
        (7, 7), "earlier", 0.5
    )


def test_clauses_are_scored_by_target_negation_and_speaker(spark):
    for row in score_toxicity(documents(spark, CASES)).collect():
        clauses = [
            (row.text[clause.start : clause.end], clause.pattern)
            for clause in row.clauses
        ]
        assert (clauses, row.score >= 0.5) == CASES[row.text]


def test_speaker_attribution_does_not_cross_document_boundaries(spark):
    scores = collect_by_id(
        score_toxicity(
            documents(spark, ['"You are a moron', '" Sam said']).coalesce(1)
        ),
        "score",
    )
    assert scores[0] > 0.5 > scores[1]


def test_detects_toxicity_at_end_of_long_text(spark):
    long_text = generate_text(200_000, 1)
    scores = collect_by_id(
        score_toxicity(documents(spark, [f"{long_text}. I will kill you", long_text])),
        "score",
    )
    assert scores[0] > 0.5 > scores[1]


def test_learns_insults_but_not_benign_words_from_near_duplicates(spark):
    shared_words = [
        f"word{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    ]
    clean_texts = [
        f"{generate_text(40, i)} {shared_words[i] if i < 32 else ''}"
        for i in range(200)
    ]
    toxic_texts = [
        f"{generate_text(20, -i)} grobnik {generate_text(20, i / 2)} grobnik"
        for i in range(1, 21)
    ]
    near_duplicates = [
        f"{' '.join(shared_words)} grobnik grobnik {i}" for i in range(20)
    ]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id >= 200)) for doc_id in range(240)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, clean_texts + toxic_texts + near_duplicates), labels_df
    )
    assert model.learned_insults[0] == "grobnik" and not set(
        model.learned_insults
    ) & set(shared_words[:32])
    scores = collect_by_id(
        score_toxicity(
            documents(spark, ["you grobnik", "you are no grobnik", clean_texts[0]]),
            model,
        ),
        "score",
    )
    assert scores[0] > 0.5 > scores[1] > scores[2]


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir)
    assert dict(scored_df.dtypes[:4]) == {
        "doc_id": "bigint",
        "held_out": "boolean",
        "score": "double",
        "predicted": "int",
    }
    held_out_df = scored_df.filter("held_out").join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_df = edge_case_documents(spark)
    model = fit_toxicity_model(
        edge_case_df,
        create_df(
            spark, [(0, 0), (1, None), (None, 1), (5, 0), (5, 0), (6, 7)], LABELS_SCHEMA
        ),
    )
    scored_rows = score_toxicity(edge_case_df, model).select("score", "row").collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and len(set(scored_rows)) == 1
    assert 0 < scored_rows[0].score < 0.1 and scored_rows[0].row == "mine"


def test_empty_input_returns_default_model_and_no_rows(spark):
    assert (
        fit_toxicity_model(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(documents(spark, [])).isEmpty()
