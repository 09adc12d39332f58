"""Tests for benchmark decontamination. All benchmark questions defined here are synthetic."""

import re

import pytest

from tallylake.llm.decontamination import decontaminate, find_leaks
from tallylake.llm.queries import benchmark_leaks
from tallylake.llm.tables import read_corpus
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
    create_df,
)

QUESTION_TEMPLATE = "{0} walks {2} {4} to school and {1} walks {3} {4} to work. How much farther does {0} walk than {1} does?"
ORIGINAL = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 5, "miles")
STOCK_PHRASE = "which of the following is the most likely reason for"
ITEMS = [
    (1, ORIGINAL),
    (2, QUESTION_TEMPLATE.format("Dora", "Emil", 7, 3, "yards")),
    (3, "name the largest moon of them"),
    (4, "the answer"),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (6, None),
    (7, ""),
    (8, generate_text(60, "item")),
    *((100 + i, f"{STOCK_PHRASE} {generate_text(12, i, 'bo')}") for i in range(30)),
]

# Passage -> expected (item_id, reparameterised), or None if the passage is not contaminated.
PASSAGES = {
    ORIGINAL: (1, False),
    ORIGINAL.upper().replace(" ", " \n"): (1, False),
    re.sub("[.?]", "", ORIGINAL.lower()): (1, False),
    QUESTION_TEMPLATE.format("Zoë", "Ravi", "1,250.5", "nine", "km"): (1, True),
    QUESTION_TEMPLATE.format("Zoë", "Ravi", "one hundred twenty-five", "3/4", "km"): (
        1,
        True,
    ),
    QUESTION_TEMPLATE.format("Zoë", "Ravi", "2 million", "forty two", "feet"): (
        1,
        True,
    ),
    "Zoë walks 3 km to school and Ravi walks 4 km to work. How much farther does Omar walk than Ravi does?": None,
    "Zoë walks 3 km to school and Ravi walks 4 days to work. How much farther does Zoë walk than Ravi does?": None,
    QUESTION_TEMPLATE.format("Zoë", "Zoë", 3, 4, "km"): None,
    QUESTION_TEMPLATE.format("Zoë", "Ravi", "Omar", "Lena", "km"): None,
    "name the largest moon of them": (3, False),
    "the answer": None,
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14": (5, False),
    "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 3": None,
    " ".join(generate_text(60, "item").split()[20:40]): (8, False),
    " ".join(generate_text(60, "item").split()[20:32]): None,
    " ".join(
        word + " xx" * (i == 30)
        for i, word in enumerate(generate_text(60, "item").split())
    ): (8, False),
    STOCK_PHRASE: None,
    ITEMS[-1][1]: (129, False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(spark, [*ITEMS, ITEMS[0]], SCHEMAS["benchmark"])


def test_flags_copies_and_consistent_rewrites_but_not_near_misses(spark, benchmark):
    texts = [
        f"{generate_text(30, 'before', 'ce')} {passage} {generate_text(30, 'after', 'ce')}"
        for passage in PASSAGES
    ]
    rows = find_leaks(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    actual = (
        (row.item_id, row.reparameterised) if row.contaminated else None for row in rows
    )
    assert dict(zip(PASSAGES, actual)) == PASSAGES
    assert (rows[0].n_items, rows[0].share, texts[0][rows[0].start : rows[0].end]) == (
        1,
        1.0,
        ORIGINAL[:-1],
    )


def test_flags_rewrites_of_questions_with_mostly_names_and_numbers(spark):
    race_template = (
        "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
    )
    scores_template = (
        "Tom 11 Ann 12 Kim 13, 14, 15, 16, 17 and Lee {} were the scores that day"
    )
    median_template = "what is the median of {}"
    original_numbers, replacement_numbers = (
        ", ".join(map(str, range(start, start + 30))) for start in (100, 500)
    )
    items = [
        race_template.format("Tom", 5, 30, "Ann", 8, 45),
        scores_template.format(18),
        median_template.format(original_numbers),
        generate_text(20, "item"),
    ]
    expected = {
        race_template.format("Raj", 7, 40, "Mia", 9, 50): (0, 1.0, True),
        race_template.format("Raj", 7, 40, "Raj", 9, 50): None,
        scores_template.format(99): (1, 1.0, True),
        median_template.format(replacement_numbers): (2, 1.0, True),
        replacement_numbers: None,
        f"a table of {replacement_numbers}": None,
        items[3].title(): (3, 1.0, False),
    }
    leaks = find_leaks(
        documents(spark, list(expected)),
        create_df(spark, list(enumerate(items)), SCHEMAS["benchmark"]),
    )
    rows = leaks.orderBy("doc_id").collect()
    actual = (
        (row.item_id, row.share, row.reparameterised) if row.contaminated else None
        for row in rows
    )
    assert dict(zip(expected, actual)) == expected


def test_flags_contiguous_match_regardless_of_item_length(spark):
    words = generate_text(400, "long").split()

    def join_passages(length: int, *starts: int) -> str:
        return " xx ".join(" ".join(words[start : start + length]) for start in starts)

    items = [
        (0, " ".join(words)),
        (1, f"{generate_text(200, 'context', 'bo')} {ORIGINAL}"),
    ]
    expected = {
        join_passages(100, 150): 0,
        **{join_passages(13, start): 0 for start in range(388)},
        join_passages(12, 200): None,
        join_passages(12, 200, 213, 226): None,
        join_passages(12, *range(0, 388, 13)): 0,
        QUESTION_TEMPLATE.format("Zoë", "Ravi", 3, 4, "km"): 1,
        QUESTION_TEMPLATE.format("Zoë", "Zoë", 3, 4, "km"): None,
    }
    leaks = find_leaks(
        documents(spark, list(expected)), create_df(spark, items, SCHEMAS["benchmark"])
    )
    rows = leaks.orderBy("doc_id").collect()
    assert dict(zip(expected, (row.item_id for row in rows))) == expected
    assert (rows[0].n_items, rows[0].share) == (1, 93 / 393)


def test_query_flags_only_documents_containing_a_benchmark_item(spark, data_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(row.text)
        for row in read_corpus(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in collect_by_id(
            read_corpus(spark, data_dir, "documents"), "text"
        ).items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        any(expected.values())
        and collect_by_id(benchmark_leaks(spark, data_dir), "contaminated") == expected
    )


def test_preserves_edge_case_rows_unless_contaminated(spark):
    edge_case_df = edge_case_documents(spark)
    benchmark_df = create_df(
        spark,
        [(None, EDGE_CASE_ROWS[4][1][-300:]), (1, EDGE_CASE_ROWS[-1][1])],
        SCHEMAS["benchmark"],
    )
    clean_df = decontaminate(edge_case_df, benchmark_df)
    assert clean_df.columns == edge_case_df.columns
    assert collect_tuples(clean_df, "doc_id", "window") == [
        (doc_id, "mine") for doc_id in (0, 1, 2, 3, 5, 5, 6, 7, 8)
    ]


def test_finds_no_leaks_for_empty_inputs(spark, benchmark):
    leaks = find_leaks(documents(spark, [ORIGINAL]), benchmark.limit(0))
    assert collect_tuples(leaks, "contaminated", "n_items") == [(False, 0)]
    assert find_leaks(documents(spark, []), benchmark).isEmpty()
