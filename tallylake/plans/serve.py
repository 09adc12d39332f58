"""Read the published Gold views for dashboards and questions."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tallylake.functions.columns import all_of, named
from tallylake.operators.access import ALLOWED, authorize, is_in_scope
from tallylake.operators.health import GoldViews
from tallylake.operators.keyed import union_all
from tallylake.plans.gold import (
    FORECAST_PREFIX,
    INVENTORY_HEALTH,
    REGIONAL_SUMMARY,
    STOCK_RISK,
    VIEWS,
)
from tallylake.plans.run_reports import counts
from tallylake.sources.folders import FULL_SCOPE, LOCATION_PARTITIONS, Scope
from tallylake.sources.lake import GOLD, Lake, TenantLake
from tallylake.sources.tables import SCHEMAS, create_local_df, create_empty_df

_HEALTH_SCHEMA = (
    "tenant_id string, product_sku string, warehouse_code string, _region string, _country string, quantity int, "
    "reserved_qty int, available_qty int, daily_demand_estimate double, coverage_days double, stock_status string, "
    "risk_flag boolean"
)

# Columns common to every tenant's view. Position-level views also retain all other Silver columns.
VIEW_SCHEMAS = {
    INVENTORY_HEALTH: _HEALTH_SCHEMA,
    REGIONAL_SUMMARY: (
        "tenant_id string, _region string, _country string, product_sku string, total_quantity bigint, "
        "total_available bigint, total_reserved bigint, avg_coverage_days double, min_coverage_days double, "
        "max_coverage_days double, warehouse_count bigint, critical_warehouses bigint, "
        "overstocked_warehouses bigint, region_stock_status string, _gold_processed_at timestamp, _gold_job string"
    ),
    STOCK_RISK: _HEALTH_SCHEMA,
}

# Dashboard columns for each view, in display order.
_POSITION_DISPLAY_COLUMNS = (
    "product_sku",
    "warehouse_code",
    "_country",
    "quantity",
    "coverage_days",
    "stock_status",
)
DISPLAY_COLUMNS = {
    INVENTORY_HEALTH: _POSITION_DISPLAY_COLUMNS,
    REGIONAL_SUMMARY: (
        "product_sku",
        "_country",
        "_region",
        "total_quantity",
        "avg_coverage_days",
        "critical_warehouses",
        "overstocked_warehouses",
    ),
    STOCK_RISK: _POSITION_DISPLAY_COLUMNS,
}

_FORECAST_DEMAND_SCHEMA = (
    "demand_source string, demand_units bigint, demand_days bigint, daily_demand double"
)
VIEW_SCHEMAS |= {
    FORECAST_PREFIX
    + view: schema.replace("daily_demand_estimate double", _FORECAST_DEMAND_SCHEMA)
    for view, schema in VIEW_SCHEMAS.items()
}
DISPLAY_COLUMNS |= {
    FORECAST_PREFIX + view: columns for view, columns in DISPLAY_COLUMNS.items()
}

_FILTER_ALIASES = {"region": "_region", "country": "_country"}

Filters = Mapping[str, object]


@dataclass(frozen=True)
class DashboardPage:
    """A view's records for display on a dashboard, and their count."""

    records: DataFrame
    count: int


def read_view(
    tenant: TenantLake,
    view: str,
    filters: Filters | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Return the rows that exactly match all filters, or an empty DataFrame if the view was never published.

    Filters with empty values or on missing columns are ignored. Region and country filters
    also prune partitions, so other locations are not read.
    """
    active_filters = {
        _FILTER_ALIASES.get(name, name): value
        for name, value in (filters or {}).items()
        if value not in (None, "")
    }
    df = tenant.table(GOLD, view).read(
        Scope(active_filters.get("_region"), active_filters.get("_country")), schema
    )
    if df is None:
        return create_empty_df(
            tenant.spark, schema or VIEW_SCHEMAS.get(view, "tenant_id string")
        )
    return df.filter(
        all_of(
            named(name) == value
            for name, value in active_filters.items()
            if name in df.columns
        )
    )


def get_dashboard_page(
    tenant: TenantLake, view: str, filters: Filters | None = None
) -> DashboardPage:
    """Return a filtered view projected to ``tenant_id`` and the available display columns."""
    df = read_view(tenant, view, filters)
    display_columns = [
        name
        for name in DISPLAY_COLUMNS.get(view, _POSITION_DISPLAY_COLUMNS)
        if name in df.columns
    ]
    return DashboardPage(df.select("tenant_id", *display_columns), df.count())


def read_as_user(
    tenant: TenantLake,
    view: str,
    user_id: int,
    grants: DataFrame,
    org_units: DataFrame,
    requested_scope: str | None = None,
) -> DataFrame:
    """Read the rows of a standard view within a user's scope, raising PermissionError if access is denied.

    For a user restricted to a region or country, only that location's partitions are read.
    """
    request = [
        {"tenant_id": tenant.name, "user_id": user_id, "asked_scope": requested_scope}
    ]
    auth_result = authorize(
        create_local_df(tenant.spark, request, SCHEMAS["questions"]), grants, org_units
    ).first()
    level = auth_result.scope_level
    scope_value = auth_result.scope_value
    schema = VIEW_SCHEMAS[view]
    if auth_result.decision != ALLOWED:
        raise PermissionError(
            f"User {user_id} of {tenant.name} is refused: {auth_result.decision}"
        )
    if level == "warehouse" and view.endswith(REGIONAL_SUMMARY):
        raise PermissionError(f"{view} sums up more than one warehouse")
    scope = (
        Scope(**{level: scope_value}) if level in LOCATION_PARTITIONS else FULL_SCOPE
    )
    df = tenant.table(GOLD, view).read(scope, schema)
    return (
        create_empty_df(tenant.spark, schema)
        if df is None
        else df.filter(is_in_scope(level, scope_value))
    )


def read_for_requests(lake: Lake, view: str, auth_results: DataFrame) -> DataFrame:
    """Read a standard view from only the partitions that overlap an allowed request's scope.

    Warehouses are identified by code regardless of location partition, so a warehouse scope reads all partitions.
    """
    level = F.when(
        F.col("scope_level").isin(*LOCATION_PARTITIONS), F.col("scope_level")
    )
    allowed_requests = auth_results.filter(F.col("decision") == ALLOWED)
    scopes_by_tenant = defaultdict(set)
    scope_counts = counts(
        allowed_requests,
        "tenant_id",
        level,
        F.when(level.isNotNull(), F.lower("scope_value")),
    )
    for tenant, partition_key, partition_value, _ in scope_counts:
        scopes_by_tenant[tenant].add(
            Scope(**{partition_key: partition_value}) if partition_value else FULL_SCOPE
        )

    def read_tenant(tenant: TenantLake) -> DataFrame | None:
        tenant_scopes = {FULL_SCOPE} & scopes_by_tenant[
            tenant.name
        ] or scopes_by_tenant[tenant.name]
        covered_by_region = F.lower("_region").isin(
            [scope.region for scope in tenant_scopes if scope.region]
        )
        df_by_scope = {
            scope: tenant.table(GOLD, view).read(scope, VIEW_SCHEMAS[view])
            for scope in tenant_scopes
        }
        scoped_dfs = [
            (scope, df) for scope, df in df_by_scope.items() if df is not None
        ]
        dfs = [
            df.filter(~covered_by_region) if scope.country else df
            for scope, df in scoped_dfs
        ]
        return union_all(dfs) if dfs else None

    return lake.gather(read_tenant, VIEW_SCHEMAS[view])


def read_month(tenant: TenantLake, view: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Read a standard view's closed months for a region, year and month scope; empty if none were published."""
    df = tenant.table(GOLD, view).by_month().read(scope, VIEW_SCHEMAS[view])
    return create_empty_df(tenant.spark, VIEW_SCHEMAS[view]) if df is None else df


def read_view_across_tenants(lake: Lake, view: str) -> DataFrame:
    """Read one standard view across all tenants in the lake."""
    return lake.gather(
        lambda tenant: read_view(tenant, view, schema=VIEW_SCHEMAS[view]),
        VIEW_SCHEMAS[view],
    )


def read_published_views(lake: Lake) -> GoldViews:
    """Read the standard views across all tenants. Requests select their rows by ``tenant_id``, never by path."""
    return GoldViews(**{view: read_view_across_tenants(lake, view) for view in VIEWS})
