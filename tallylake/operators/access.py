"""Role-based access control: which part of a tenant's stock each user may see."""

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.coverage import OVERSTOCKED, has_status
from tallylake.operators.keyed import skew_safe_join, top_n_with_group_size
from tallylake.operators.retrieval import EVIDENCE_ROWS, STOCK_RISK, matches_section
from tallylake.session import materialize

# Ordered from narrowest to widest.
SCOPE_LEVELS = ("warehouse", "country", "region", "global")

# Role -> (default scope level, widest scope level it may request).
ROLE_LEVELS = {
    "warehouse_manager": ("warehouse", "country"),
    "country_manager": ("country", "country"),
    "regional_manager": ("region", "region"),
    "supply_chain_manager": ("region", "global"),
    "executive": ("global", "global"),
}

ALLOWED = "allowed"

_SCOPE_COLUMNS = ("tenant_id", "scope_level", "scope_key")
_LOCATION_COLUMNS = {
    "warehouse": "warehouse_code",
    "country": "_country",
    "region": "_region",
}


def _with_org_unit(grants_df: DataFrame, org_units_df: DataFrame) -> DataFrame:
    """Add a ``unit`` location struct to each grant. It is null unless the org unit is active and in the same tenant."""
    locations = F.struct(
        F.col("warehouse_code").alias("warehouse"), "country", "region"
    )
    active_units_df = org_units_df.filter("is_active").select(
        "tenant_id", F.col("unit_id").alias("org_unit_id"), locations.alias("unit")
    )
    return skew_safe_join(grants_df, active_units_df, ["tenant_id", "org_unit_id"])


def _with_access_decision(df: DataFrame, requested_level: Column) -> DataFrame:
    """Add ``decision``, ``scope_level`` and ``scope_value`` to rows with a ``user_role`` and a ``unit``."""
    role, unit = F.col("user_role"), F.col("unit")
    default_level, max_level = (
        F.coalesce(
            *(
                F.when(role == name, levels[index])
                for name, levels in ROLE_LEVELS.items()
            )
        )
        for index in (0, 1)
    )
    level = F.coalesce(requested_level, default_level)
    location = F.coalesce(
        *(F.when(level == name, unit[name]) for name in SCOPE_LEVELS[:-1])
    )
    all_levels = F.lit(list(SCOPE_LEVELS))
    decision = (
        F.when(unit.isNull() | default_level.isNull(), "no_grant")
        .when(~level.isin(*SCOPE_LEVELS), "bad_scope")
        .when(
            F.array_position(all_levels, level)
            > F.array_position(all_levels, max_level),
            "too_wide",
        )
        .when((level != "global") & location.isNull(), "no_place")
        .otherwise(ALLOWED)
    )
    is_allowed = F.col("decision") == ALLOWED
    return df.withColumn("decision", decision).withColumns(
        {
            "scope_level": F.when(is_allowed, level),
            "scope_value": F.when(is_allowed, location),
        }
    )


def authorize(
    requests_df: DataFrame, grants_df: DataFrame, org_units_df: DataFrame
) -> DataFrame:
    """Check each request's ``asked_scope`` against the user's grant and resolve allowed scopes to a location.

    The decision is ``allowed`` or the first denial reason: ``no_grant``, ``bad_scope``, ``too_wide``, ``no_place``.
    """
    joined_df = skew_safe_join(
        requests_df, _with_org_unit(grants_df, org_units_df), ["tenant_id", "user_id"]
    )
    return _with_access_decision(joined_df, F.col("asked_scope")).select(
        *requests_df.columns, "decision", "scope_level", "scope_value"
    )


def _scope_key(level: Column, location: Column) -> Column:
    """Build a scope's join key. Warehouse codes are case-sensitive; countries and regions are not."""
    return (
        F.when(level == "global", "")
        .when(level == "warehouse", location)
        .otherwise(F.lower(location))
    )


def _with_scope_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "scope_key", _scope_key(F.col("scope_level"), F.col("scope_value"))
    )


def _row_scope_key(level: str) -> Column:
    """Return a stock row's scope key at the given level."""
    return _scope_key(
        F.lit(level),
        F.lit("") if level == "global" else F.col(_LOCATION_COLUMNS[level]),
    )


def is_in_scope(level: str, location: str | None) -> Column:
    """Return whether a stock row belongs to the given resolved scope."""
    return _row_scope_key(level) == _scope_key(F.lit(level), F.lit(location))


def is_in_own_scope() -> Column:
    """Return whether a stock row belongs to the scope defined by its ``scope_level`` and ``scope_value``."""
    level = F.col("scope_level")
    row_key = F.coalesce(
        *(F.when(level == name, _row_scope_key(name)) for name in SCOPE_LEVELS)
    )
    return row_key == _scope_key(level, F.col("scope_value"))


def _explode_scopes(positions_df: DataFrame) -> DataFrame:
    """Explode each position into four rows, one per scope level."""
    scopes = [
        F.struct(
            F.lit(level).alias("scope_level"), _row_scope_key(level).alias("scope_key")
        )
        for level in SCOPE_LEVELS
    ]
    return positions_df.select("*", F.inline(F.array(*scopes)))


def role_scope_totals(
    grants_df: DataFrame, org_units_df: DataFrame, health_df: DataFrame
) -> DataFrame:
    """Return totals for each user's default scope. Each scope is aggregated once, however many users share it."""
    measures = {
        "positions": F.count("*"),
        "total_quantity": F.sum("quantity"),
        "risk_positions": F.count_if("risk_flag"),
        "overstocked_positions": F.count_if(has_status(OVERSTOCKED)),
    }
    totals_df = (
        _explode_scopes(health_df)
        .groupBy(*_SCOPE_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    user_scopes_df = _with_scope_key(
        _with_access_decision(_with_org_unit(grants_df, org_units_df), F.lit(None))
    )
    return skew_safe_join(user_scopes_df, totals_df, _SCOPE_COLUMNS).select(
        "user_id",
        "tenant_id",
        "scope_level",
        "scope_value",
        *(F.zeroifnull(name).alias(name) for name in measures)
    )


def scoped_risk_evidence(
    authorized_df: DataFrame, health_df: DataFrame, max_rows: int = EVIDENCE_ROWS
) -> DataFrame:
    """Return the most urgent at-risk positions within the scope of each allowed stock risk question."""
    display_columns = [
        "product_sku",
        "warehouse_code",
        "_country",
        "quantity",
        "coverage_days",
        "stock_status",
    ]
    at_risk_df = materialize(
        health_df.filter("risk_flag").select("tenant_id", "_region", *display_columns)
    )
    urgency_order = ["coverage_days", "quantity", "product_sku", "warehouse_code"]
    evidence_df = top_n_with_group_size(
        _explode_scopes(at_risk_df),
        _SCOPE_COLUMNS,
        urgency_order,
        max_rows,
        "candidates",
    )
    questions_df = _with_scope_key(
        authorized_df.filter(
            (F.col("decision") == ALLOWED) & matches_section(STOCK_RISK)
        )
    )
    return skew_safe_join(
        questions_df.select("question_id", *_SCOPE_COLUMNS),
        evidence_df,
        _SCOPE_COLUMNS,
        "inner",
    ).select("question_id", "row_rank", "candidates", "tenant_id", *display_columns)
