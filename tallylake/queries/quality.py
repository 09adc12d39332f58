"""Data quality queries for source feeds and lake layers, using exact checks or approximate sketches."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import quality, sketches
from tallylake.queries.inputs import HISTORY_END, Inputs


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between source payload fields and the registry's mappings."""
    inputs = Inputs(spark, data_dir)
    return quality.detect_schema_drift(
        inputs.topics().read(), inputs.table("source_mappings")
    )


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows that violate each validation rule, per tenant and landing date."""
    return quality.count_rule_violations(Inputs(spark, data_dir).readings())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze with Silver per warehouse, accounting for every Bronze row."""
    return quality.reconcile_layers(Inputs(spark, data_dir).readings())


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of messages not yet landed in Bronze for each inventory topic partition."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_landing_backlog(inputs.readings(), inputs.topics().read())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced product and warehouse codes that are missing from master data."""
    inputs = Inputs(spark, data_dir)
    records_by_object = {
        "inventory": inputs.positions([]),
        "shipment": inputs.shipments(),
        "purchaseorder": inputs.orders(),
        "forecast": inputs.forecasts([]),
    }
    return quality.find_orphan_references(
        records_by_object, inputs.products([]), inputs.warehouses([])
    )


def tenant_isolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records whose declared tenant is missing or differs from the owning tenant."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_tenant_isolation(inputs.readings(), inputs.topics().read())


def stale_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that have not been reported or counted for 30 days."""
    return quality.find_stale_positions(
        Inputs(spark, data_dir).positions(["quantity", "last_counted"]), HISTORY_END
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and lateness of readings that arrive out of order for their position."""
    return quality.summarize_late_arrivals(Inputs(spark, data_dir).readings())


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least one day in each warehouse's feed."""
    return quality.find_feed_gaps(Inputs(spark, data_dir).readings(), HISTORY_END)


def approx_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of in-stock products and positions at each organization level."""
    return sketches.estimate_assortment(Inputs(spark, data_dir).readings())


def approx_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from extraction to landing, per country."""
    return sketches.estimate_landing_lag(Inputs(spark, data_dir).readings())


def approx_busiest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products and warehouses that account for at least 1% of their tenant's feed."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).readings())
