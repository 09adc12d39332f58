"""Stock rollups over the organisation hierarchy and graph analysis of shipping lanes between warehouses."""

from pyspark.sql import DataFrame, functions as F

from tallylake.functions.coverage import OVERSTOCKED, has_status
from tallylake.functions.parsing import status_matches
from tallylake.operators.graph import connected_components, compute_subtree_sums
from tallylake.operators.keyed import skew_safe_join
from tallylake.operators.routes import find_nearest_sources
from tallylake.session import materialize
from tallylake.sources.objects import POSITION_KEY


def roll_up_org_tree_stock(org_units: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute subtree size and stock totals for every org unit. Handles arbitrary depth and cycles.

    Each position is assigned to its warehouse's unit, falling back to its country's unit.
    """
    measures = {
        "positions": F.count("*"),
        "total_quantity": F.sum("quantity"),
        "out_of_stock": F.count_if(F.col("quantity") == 0),
    }
    stock = positions.groupBy(
        "tenant_id",
        F.col("warehouse_code").alias("warehouse"),
        F.lower("_country").alias("country"),
    ).agg(*(value.alias(name) for name, value in measures.items()))
    for level, location in (
        ("warehouse", F.col("warehouse_code")),
        ("country", F.lower("country")),
    ):
        units = org_units.filter(F.col("unit_level") == level).groupBy(
            "tenant_id", location.alias(level)
        )
        stock = skew_safe_join(
            stock,
            units.agg(F.min("unit_id").alias(f"{level}_unit")),
            ["tenant_id", level],
        )
    direct_stock = stock.groupBy(
        F.coalesce("warehouse_unit", "country_unit").alias("unit_id")
    ).agg(*(F.sum(name).alias(name) for name in measures))
    units = org_units.join(direct_stock, "unit_id", "left").select(
        "tenant_id",
        F.col("unit_id").alias("node"),
        F.col("parent_id").alias("parent"),
        F.lit(1).cast("long").alias("subtree_units"),
        *(F.zeroifnull(name).alias(name) for name in measures),
    )
    subtrees = compute_subtree_sums(
        materialize(units), ["subtree_units", *measures]
    ).withColumnRenamed("node", "unit_id")
    return org_units.join(subtrees, ["tenant_id", "unit_id"]).select(
        "unit_id", "tenant_id", "unit_level", "subtree_units", *measures
    )


def get_shipping_lanes(shipments: DataFrame) -> DataFrame:
    """Return distinct origin-destination warehouse pairs, excluding cancelled shipments and self-loops."""
    return (
        shipments.filter(~status_matches("status", "cancelled"))
        .select(
            "tenant_id",
            F.col("origin_warehouse").alias("origin"),
            F.col("destination_warehouse").alias("destination"),
        )
        .filter(F.col("origin") != F.col("destination"))
        .distinct()
    )


def find_transfer_networks(shipments: DataFrame) -> DataFrame:
    """Find connected components of the undirected lane graph, each identified by its minimum warehouse code."""
    components = connected_components(get_shipping_lanes(shipments))
    networks = components.groupBy("tenant_id", "component").agg(
        F.min("node").alias("network_id"), F.count("*").alias("network_size")
    )
    return skew_safe_join(components, networks, ["tenant_id", "component"]).select(
        "tenant_id", F.col("node").alias("warehouse_code"), "network_id", "network_size"
    )


def find_resupply_routes(coverage: DataFrame, shipments: DataFrame) -> DataFrame:
    """For each at-risk position, find the nearest warehouse by hop count that is overstocked with its product."""
    is_overstocked = has_status(OVERSTOCKED)
    candidates = materialize(
        coverage.filter(F.col("risk_flag") | is_overstocked).select(
            *POSITION_KEY, "quantity", "risk_flag", "stock_status"
        )
    )
    at_risk = candidates.filter("risk_flag").select(*POSITION_KEY)
    donors = candidates.filter(is_overstocked)
    product_key = ["tenant_id", "product_sku"]
    eligible_donors = skew_safe_join(
        donors.select(*POSITION_KEY),
        at_risk.select(*product_key).distinct(),
        product_key,
        "left_semi",
    )
    routes = find_nearest_sources(
        get_shipping_lanes(shipments),
        sources=eligible_donors.withColumnRenamed("warehouse_code", "node"),
        targets=at_risk.withColumnRenamed("warehouse_code", "node"),
        item="product_sku",
    ).withColumnsRenamed({"node": "warehouse_code", "source": "donor_warehouse"})
    donor_stock = donors.select(*POSITION_KEY, "quantity").toDF(
        *product_key, "donor_warehouse", "donor_quantity"
    )
    return at_risk.join(
        skew_safe_join(routes, donor_stock, [*product_key, "donor_warehouse"]),
        list(POSITION_KEY),
        "left",
    ).select(*POSITION_KEY, "donor_warehouse", "hops", "donor_quantity")
