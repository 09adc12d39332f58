"""Queries that route, authorize and answer a table of natural-language questions."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import access, answers, dashboard, interpretation, retrieval
from tallylake.operators.health import GoldViews
from tallylake.operators.positions import LOCATION_AND_ALL_QUANTITY_COLUMNS
from tallylake.plans.gold import FORECAST_PREFIX, INVENTORY_HEALTH
from tallylake.plans.serve import (
    read_view_across_tenants,
    read_published_views,
    read_for_requests,
)
from tallylake.queries.gold import create_forecast_gold_lake, create_gold_lake
from tallylake.queries.inputs import Inputs
from tallylake.session import materialize
from tallylake.sources.objects import POSITION_KEY

_PRODUCT_DETAIL_COLUMNS = ("product_name", "category", "brand")


def _build_gold_views(inputs: Inputs) -> GoldViews:
    health_df = inputs.health(LOCATION_AND_ALL_QUANTITY_COLUMNS).select(
        *POSITION_KEY,
        *LOCATION_AND_ALL_QUANTITY_COLUMNS,
        "coverage_days",
        "stock_status"
    )
    return GoldViews.of(materialize(health_df))


def _authorize_questions(inputs: Inputs) -> DataFrame:
    return access.authorize(
        inputs.table("questions"),
        inputs.table("user_grants"),
        inputs.table("org_units"),
    )


def question_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each question to data sections based on its keywords."""
    return retrieval.route_questions(Inputs(spark, data_dir).table("questions")).drop(
        "tenant_id"
    )


def question_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the ten most urgent Gold rows for each question and section."""
    inputs = Inputs(spark, data_dir)
    return retrieval.retrieve_question_evidence(
        inputs.table("questions"), _build_gold_views(inputs)
    )


def question_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Gold views and use them to build the LLM context for each question."""
    inputs = Inputs(spark, data_dir)
    return retrieval.build_question_context(
        inputs.table("questions"), read_published_views(create_gold_lake(inputs))
    )


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text answer to each question, with products, warehouses, quantities and recommended actions."""
    inputs = Inputs(spark, data_dir)
    products = materialize(inputs.products(_PRODUCT_DETAIL_COLUMNS))
    return answers.answer_questions(
        inputs.table("questions"), materialize(inputs.health()), products
    )


def scoped_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question from the forecast Gold rows the user can access, denying requests their role disallows."""
    inputs = Inputs(spark, data_dir)
    lake = create_forecast_gold_lake(inputs, [INVENTORY_HEALTH])
    requests = materialize(_authorize_questions(inputs))
    visible_df = read_for_requests(lake, FORECAST_PREFIX + INVENTORY_HEALTH, requests)
    products = materialize(inputs.products(["category"]))
    return answers.answer_scoped_questions(
        requests, visible_df, inputs.table("org_units"), products, inputs.warehouses([])
    )


def dashboard_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six dashboard reports from forecast Gold data at tenant, region and country level."""
    lake = create_forecast_gold_lake(Inputs(spark, data_dir), [INVENTORY_HEALTH])
    return dashboard.build_dashboard_answers(
        read_view_across_tenants(lake, FORECAST_PREFIX + INVENTORY_HEALTH)
    )


def question_to_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each question into a structured query: a Gold view plus the products, locations and limits to filter on."""
    inputs = Inputs(spark, data_dir)
    products = inputs.products(_PRODUCT_DETAIL_COLUMNS)
    return interpretation.build_structured_queries(
        inputs.table("questions"), inputs.table("org_units"), products
    )


def fallback_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tenant's full risk and overstock sections using forecast demand."""
    output_columns = (
        "product_sku",
        "warehouse_code",
        "_country",
        "quantity",
        "coverage_days",
        "stock_status",
    )
    sections = retrieval.build_fallback_sections(
        Inputs(spark, data_dir).coverage().select("tenant_id", *output_columns)
    )
    return sections.select("tenant_id", "section", *output_columns, "is_fallback")


def request_authorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role-based authorization decision and resolved scope for each question."""
    return _authorize_questions(Inputs(spark, data_dir)).select(
        "question_id", "decision", "scope_level", "scope_value"
    )


def role_scope_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock and risk totals for each user over their role's default scope."""
    inputs = Inputs(spark, data_dir)
    return access.role_scope_totals(
        inputs.table("user_grants"), inputs.table("org_units"), inputs.coverage()
    )


def scoped_risk_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most urgent positions the user can access for each authorized risk question."""
    inputs = Inputs(spark, data_dir)
    return access.scoped_risk_evidence(_authorize_questions(inputs), inputs.coverage())
