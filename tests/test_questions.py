"""Tests for question routing, authorisation, parsing and answering. All questions are synthetic."""

import pytest

from tallylake.operators.access import authorize
from tallylake.operators.answers import answer_questions, answer_scoped_questions
from tallylake.operators.dashboard import build_dashboard_answers
from tallylake.operators.health import inventory_health
from tallylake.operators.interpretation import (
    build_structured_queries,
    with_parsed_terms,
)
from tallylake.operators.retrieval import build_question_context, route_questions
from tallylake.queries import questions as queries
from tests.helpers import (
    assert_matches_sql,
    connect_duckdb,
    records,
    table,
    collect_tuples,
)


def create_questions_df(spark, *texts, tenants=None):
    rows = [
        {"question_id": question_id, "tenant_id": tenant, "question": text}
        for question_id, (text, tenant) in enumerate(
            zip(texts, tenants or ["acme"] * len(texts), strict=True)
        )
    ]
    return table(spark, "questions", rows)


def collect_sorted_by_question(df):
    return sorted(records(df), key=lambda row: row["question_id"])


def test_keyword_routing_matches_substrings_and_is_whitespace_sensitive(spark):
    routes_df = route_questions(
        create_questions_df(
            spark, "", "UKULELES", "stock  out", "Surplus or shortage by country?"
        )
    )
    assert collect_tuples(routes_df, "question_id", "section_order", "section") == [
        (0, 4, "inventory"),
        (1, 3, "regional"),
        (2, 4, "inventory"),
        (3, 1, "stock_risk"),
        (3, 2, "overstocked"),
        (3, 3, "regional"),
    ]


def test_authorize_returns_decision_and_scope(spark):
    base_unit = {"tenant_id": "acme", "is_active": True, "region": "north"}
    units = [
        {**base_unit, "unit_id": "site", "country": "arden", "warehouse_code": "W1"},
        {**base_unit, "unit_id": "north"},
        {**base_unit, "unit_id": "closed", "is_active": None},
    ]
    cases = [
        ("warehouse_manager", "site", None, ("allowed", "warehouse", "W1")),
        ("warehouse_manager", "site", "country", ("allowed", "country", "arden")),
        ("warehouse_manager", "site", "region", ("too_wide", None, None)),
        ("supply_chain_manager", "north", "global", ("allowed", "global", None)),
        ("regional_manager", "north", "country", ("no_place", None, None)),
        ("executive", "north", "Global", ("bad_scope", None, None)),
        ("EXECUTIVE", "north", None, ("no_grant", None, None)),
        ("executive", "closed", "nonsense", ("no_grant", None, None)),
    ]
    rows = [
        {
            "question_id": n,
            "user_id": n,
            "tenant_id": "acme",
            "user_role": role,
            "org_unit_id": unit_id,
            "asked_scope": scope,
        }
        for n, (role, unit_id, scope, _) in enumerate(cases)
    ]
    decisions_df = authorize(
        table(spark, "questions", rows),
        table(spark, "user_grants", rows),
        table(spark, "org_units", units),
    )
    assert [
        (row["decision"], row["scope_level"], row["scope_value"])
        for row in collect_sorted_by_question(decisions_df)
    ] == [case[3] for case in cases]


def test_builds_structured_queries_from_questions(spark):
    units = [
        {
            "tenant_id": "acme",
            "region": "far isles",
            "country": "ko'ruva",
            "warehouse_code": "KU-DC-01",
        }
    ]
    base_product = {
        "tenant_id": "acme",
        "category": "Cables & Plugs",
        "brand": "Quenby",
    }
    products = [
        {
            **base_product,
            "sku": "CBL-001-ASH",
            "product_name": "Long Grey Garden Extension Lead",
        },
        {**base_product, "sku": "CBL-002-ASH", "product_name": "Long Grey Garden Hose"},
        {**base_product, "sku": "X", "tenant_id": "acme2", "category": "Tents"},
    ]
    at_risk_statuses = ["OUT_OF_STOCK", "CRITICAL"]
    cases = {
        "": {},
        "Was trade in tents brisk over the holidays?": {},
        "ＲＩＳＫ check for cbl-001-ash at KU-RE-000123": {
            "gold_view": "stock_risk",
            "stock_statuses": at_risk_statuses,
            "product_skus": ["CBL-001-ASH"],
            "warehouse_codes": ["KU-RE-000123"],
        },
        "Compare cables & plugs region by region.": {
            "gold_view": "regional_summary",
            "categories": ["Cables & Plugs"],
            "group_by": "_region",
        },
        "Top 5 Quenby lines with surplus in Ko'ruva or the Far Isles": {
            "gold_view": "stock_risk",
            "stock_statuses": ["OVERSTOCKED"],
            "brands": ["Quenby"],
            "regions": ["far isles"],
            "countries": ["ko'ruva"],
            "row_limit": 5,
        },
        "What runs out within 2 weeks and has under 40 units?": {
            "max_coverage_days": 14.0,
            "max_quantity": 40,
            "exclusive_limits": ["max_quantity"],
        },
        "What lasts at least 120 days in Peru?": {
            "min_coverage_days": 120.0,
            "unknown_place": "Peru",
        },
        "What, other than Quenby and cbl-002-ash, is stocked in Ko'ruva?": {
            "gold_view": "regional_summary",
            "countries": ["ko'ruva"],
            "excluded_names": ["CBL-002-ASH", "Quenby"],
        },
        "Quenby lines that are not in the Far Isles": {
            "brands": ["Quenby"],
            "excluded_names": ["far isles"],
        },
        "critical but not yet empty Quenby lines": {
            "gold_view": "stock_risk",
            "stock_statuses": ["CRITICAL"],
            "brands": ["Quenby"],
        },
        "filler " * 3000
        + "and the long grey garden extension lead?": {
            "product_names": [products[0]["product_name"]]
        },
    }
    queries_df = build_structured_queries(
        create_questions_df(spark, *cases),
        table(spark, "org_units", units),
        table(spark, "product_records", products),
    )
    for query, expected in zip(
        collect_sorted_by_question(queries_df.drop("report")),
        cases.values(),
        strict=True,
    ):
        actual = {
            name: value
            for name, value in query.items()
            if value and name not in ("question_id", "tenant_id")
        }
        assert actual == {"gold_view": "inventory_health", **expected}


def test_parses_numbers_exclusive_limits_negation_and_sort_order(spark):
    def exclusive_limit(limit, value):
        return {limit: value, "exclusive_limits": [limit]}

    cases = {
        "less than 2.5 days": exclusive_limit("max_coverage_days", 2.5),
        "more than 1.5 months": exclusive_limit("min_coverage_days", 45),
        "More  than 1,000 units?": exclusive_limit("min_quantity", 1000),
        "fewer than 40 units": exclusive_limit("max_quantity", 40),
        "no more than 40 units": {"max_quantity": 40},
        "between 10 and 20 days": {"min_coverage_days": 10, "max_coverage_days": 20},
        "gone in the next two weeks": {"max_coverage_days": 14},
        "50 units or more of A-7": {"min_quantity": 50},
        "empty 3 days ago": {"stock_statuses": ["OUT_OF_STOCK"]},
        "sold in the last 3 days": {},
        "not at risk": {"stock_statuses": ["LOW", "HEALTHY", "OVERSTOCKED"]},
        "critical but not yet empty": {"stock_statuses": ["CRITICAL"]},
        "lowest stock coverage": {"order_by": "coverage_days ASC"},
        "who holds the most units": {"order_by": "quantity DESC"},
    }
    parsed_rows = records(
        with_parsed_terms(create_questions_df(spark, *cases).select("question")).drop(
            "report"
        )
    )
    assert {
        row.pop("question"): {name: value for name, value in row.items() if value}
        for row in parsed_rows
    } == cases


@pytest.fixture(scope="module")
def products(spark):
    categories = {"LMP-1": "Lamps", "FAN-2": "Fans", "FAN-3": "Fans", "FAN-4": "Fans"}
    rows = [
        {"tenant_id": "acme", "sku": sku, "category": category}
        for sku, category in categories.items()
    ]
    return table(spark, "product_records", rows)


# Maps each dashboard quick question to its report.
QUICK_QUESTIONS = {
    "Which warehouses are at risk of stocking out in the next 7 days?": "at_risk",
    "Which products are overstocked across Europe?": "overstocked",
    "Which products have the lowest stock coverage?": "lowest_coverage",
    "Recommend stock transfers to balance inventory across Europe": "transfers",
    "What is the overall inventory health status?": "health",
    "Which country has the most critical stock positions?": "worst_country",
}


def test_scoped_answer_totals_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.scoped_answers(spark, data_dir).drop("answer"),
        "scoped_answer_totals",
        data_dir,
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.question_answers, "answer"), (queries.question_to_query, "gold_view")],
)
def test_returns_one_result_per_question(spark, data_dir, query, column):
    results = collect_tuples(query(spark, data_dir), "question_id", column)
    assert [(question_id,) for question_id, _ in results] == sorted(
        connect_duckdb(data_dir).execute("SELECT question_id FROM questions").fetchall()
    )
    assert all(text and "null" not in text for _, text in results)
