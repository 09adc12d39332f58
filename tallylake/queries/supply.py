"""Supply planning and distribution network queries."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import network, supply, usage
from tallylake.queries.inputs import HISTORY_END, PLANNED_PERIOD, Inputs


def transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from overstocked to understocked warehouses for each product and region."""
    return supply.transfer_plan(Inputs(spark, data_dir).coverage())


def projected_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each position's stockout day in the coming month, with and without inbound shipments."""
    inputs = Inputs(spark, data_dir)
    return supply.projected_stockout(
        inputs.coverage(), inputs.shipments(), PLANNED_PERIOD
    )


def replenishment_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity still to be ordered for the coming month, per product and country."""
    inputs = Inputs(spark, data_dir)
    positions_df = inputs.positions(["_country", "quantity"])
    warehouses_df = inputs.warehouses(["country"])
    return supply.compute_replenishment_needs(
        inputs.demand(),
        positions_df,
        inputs.orders(),
        inputs.shipments(),
        warehouses_df,
    )


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the safety stock and reorder point per product and country, flagging stock below the reorder point."""
    inputs = Inputs(spark, data_dir)
    positions_df = inputs.positions(["_country", "quantity"])
    return usage.compute_reorder_points(
        positions_df, inputs.readings(), inputs.orders(), HISTORY_END
    )


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's on-time performance, lead time and overdue orders."""
    return supply.compute_supplier_performance(
        Inputs(spark, data_dir).orders(), HISTORY_END
    )


def container_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay of each in-transit container and the number of at-risk positions awaiting it."""
    inputs = Inputs(spark, data_dir)
    return supply.compute_container_delays(
        inputs.shipments(), inputs.coverage(), HISTORY_END
    )


def org_tree_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stock to every unit in each tenant's organisation hierarchy."""
    inputs = Inputs(spark, data_dir)
    return network.roll_up_org_tree_stock(
        inputs.table("org_units"), inputs.positions(["_country", "quantity"])
    )


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of warehouses linked by shipments."""
    return network.find_transfer_networks(Inputs(spark, data_dir).shipments())


def resupply_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each at-risk position, find the nearest warehouse with a surplus of its product."""
    inputs = Inputs(spark, data_dir)
    return network.find_resupply_routes(inputs.coverage(), inputs.shipments())
