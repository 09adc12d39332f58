"""Supply planning: transfers, stockout dates, replenishment, suppliers and containers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import integer_divide, total, to_wide_decimal
from tallylake.functions.coverage import HEALTHY, OVERSTOCKED, has_status
from tallylake.functions.times import (
    DAY,
    HOUR,
    elapsed,
    timestamp_literal,
    month_start,
    utc_date,
)
from tallylake.operators.health import DAYS_PER_MONTH
from tallylake.operators.keyed import skew_safe_join, union_all
from tallylake.operators.ordered import (
    lead,
    running_min,
    running_sum,
    apply_window_functions,
)
from tallylake.sources.objects import POSITION_KEY


def transfer_plan(
    coverage: DataFrame,
    target_days: int = DAYS_PER_MONTH,
    per: Sequence[str] = ("tenant_id",),
) -> DataFrame:
    """Allocate overstock to understocked warehouses within each product and region, up to ``target_days`` of coverage.

    Donors are ordered by largest surplus and receivers by lowest coverage. The running totals of surpluses and
    shortfalls split the same range of units, and each interval between consecutive boundaries is one transfer. This
    avoids a cross join of donors and receivers, and each group yields fewer transfers than it has positions.
    """
    group_keys = [*per, "product_sku", "_region"]
    is_donor = F.col("gives")
    cumulative_units = F.col("reach")
    target_quantity = integer_divide(
        F.col("demand_units") * target_days + F.col("demand_days") - 1,
        F.col("demand_days"),
    )
    surplus = F.col("quantity") - target_quantity
    imbalances = (
        coverage.filter(~has_status(HEALTHY))
        .withColumn("gives", has_status(OVERSTOCKED))
        .select(
            *group_keys,
            "warehouse_code",
            is_donor,
            F.when(is_donor, surplus).otherwise(-surplus).alias("units"),
            F.when(is_donor, -surplus).otherwise(F.col("coverage_days")).alias("turn"),
        )
        .filter(F.col("units") > 0)
    )
    boundaries = apply_window_functions(
        imbalances,
        [*group_keys, "gives"],
        ["turn", "warehouse_code"],
        reach=running_sum("units"),
    )

    # In descending boundary order, each interval belongs to the most recently seen donor and receiver.
    boundary = F.struct(cumulative_units, "warehouse_code")
    intervals = apply_window_functions(
        boundaries.drop("units", "turn"),
        group_keys,
        [-cumulative_units, is_donor],
        donor=running_min(F.when(is_donor, boundary)),
        receiver=running_min(F.when(~is_donor, boundary)),
        start=lead(cumulative_units),
    )
    transfers = intervals.select(
        *per,
        "product_sku",
        F.col("donor.warehouse_code").alias("from_warehouse"),
        F.col("receiver.warehouse_code").alias("to_warehouse"),
        "_region",
        (cumulative_units - F.zeroifnull("start")).alias("quantity"),
    )
    return transfers.dropna(subset=["from_warehouse", "to_warehouse"]).filter(
        F.col("quantity") > 0
    )


def _filter_outstanding(orders_or_shipments: DataFrame) -> DataFrame:
    return orders_or_shipments.filter(F.col("is_open") & (F.col("quantity") > 0))


def projected_stockout(
    coverage: DataFrame, shipments: DataFrame, period: str
) -> DataFrame:
    """Project each position's first stockout date in the month from forecast demand, with and without inbound shipments."""
    start = month_start(period)
    end = month_start(period, 1)
    month_days = (end - start).days
    # Day offsets are zero-based, and overdue shipments are expected on day 0. Arrivals are summed per position and day.
    arrival_day = F.greatest(F.datediff(utc_date("eta"), F.lit(start.date())), F.lit(0))
    inbound = (
        _filter_outstanding(shipments)
        .filter(F.col("eta") < timestamp_literal(end))
        .withColumnRenamed("destination_warehouse", "warehouse_code")
        .groupBy(*POSITION_KEY, arrival_day.alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum("units").alias("inbound"),
            F.sort_array(F.collect_list(F.struct("day", "units"))).alias("arrivals"),
        )
    )

    def compute_days_covered(supply: Column) -> Column:
        demand_units = F.col("demand_units")
        scaled_supply = to_wide_decimal(supply) * F.col("demand_days")
        return (
            F.when(supply < 0, 0)
            .when(scaled_supply >= demand_units * month_days, month_days)
            .otherwise(integer_divide(scaled_supply, demand_units))
        )

    def compute_stockout_date(supply: Column) -> Column:
        return F.date_add(
            F.lit(start.date()),
            F.nullif(compute_days_covered(supply), F.lit(month_days)).cast("int"),
        )

    on_hand = F.col("quantity").cast("long")
    supply_with_timely_arrivals = F.aggregate(
        "arrivals",
        on_hand,
        lambda supply, arrival: supply
        + F.when(
            arrival["day"] <= compute_days_covered(supply), arrival["units"]
        ).otherwise(0),
    )
    return (
        coverage.filter(F.col("demand_source") == "forecast")
        .join(inbound, list(POSITION_KEY), "left")
        .withColumn("supply", F.coalesce(supply_with_timely_arrivals, on_hand))
        .select(
            *POSITION_KEY,
            "quantity",
            F.zeroifnull("inbound").alias("inbound_quantity"),
            compute_stockout_date(F.col("supply")).alias("stockout_date"),
            compute_stockout_date(on_hand).alias("unaided_stockout_date"),
        )
    )


def compute_replenishment_needs(
    demand: DataFrame,
    positions: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Compute the shortfall per country and forecast product, net of on-hand stock, open orders and shipments."""
    destinations = warehouses.select(
        "tenant_id", F.col("code").alias("destination_warehouse"), "country"
    )
    components = {
        "demand": demand.withColumnsRenamed(
            {"_country": "country", "predicted_demand": "quantity"}
        ),
        "on_hand": positions.withColumnRenamed("_country", "country"),
        "on_order": _filter_outstanding(orders),
        "in_transit": skew_safe_join(
            _filter_outstanding(shipments),
            destinations,
            ["tenant_id", "destination_warehouse"],
            "inner",
        ),
    }
    keys = ["tenant_id", "product_sku", "country"]
    net_demand = (
        F.col("demand") - F.col("on_hand") - F.col("on_order") - F.col("in_transit")
    )
    return (
        union_all(
            df.select(*keys, F.col("quantity").alias(name))
            for name, df in components.items()
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in components))
        .filter(F.col("demand").isNotNull())
        .fillna(0, list(components))
        .withColumn("shortfall", F.greatest(net_demand, F.lit(0)))
    )


def compute_supplier_performance(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute on-time deliveries, average lead time and overdue orders per supplier."""
    is_overdue = F.col("is_open") & (
        F.col("expected_delivery") < timestamp_literal(as_of)
    )
    return orders.groupBy("tenant_id", "supplier_id").agg(
        F.count("*").alias("order_count"),
        F.count("received_at").alias("received_orders"),
        F.count_if(F.col("received_at") <= F.col("expected_delivery")).alias(
            "on_time_orders"
        ),
        F.avg(elapsed("ordered_at", "received_at", DAY)).alias("avg_lead_days"),
        F.count_if(is_overdue).alias("overdue_orders"),
        total(F.when(is_overdue, F.col("quantity"))).alias("overdue_quantity"),
    )


def compute_container_delays(
    shipments: DataFrame, coverage: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each in-transit container's ETA slippage and the number of at-risk positions it supplies."""
    deliveries = (
        shipments.filter(F.col("is_open") & F.col("container_id").isNotNull())
        .withColumnRenamed("destination_warehouse", "warehouse_code")
        .groupBy(*POSITION_KEY, "container_id")
        .agg(
            F.count("*").alias("shipments"),
            F.sum("quantity").alias("total_quantity"),
            F.count_if(F.col("eta") < timestamp_literal(as_of)).alias(
                "overdue_shipments"
            ),
            F.max(elapsed("first_eta", "eta", HOUR)).alias("slip_hours"),
        )
    )
    return (
        skew_safe_join(
            deliveries,
            coverage.filter("risk_flag").select(*POSITION_KEY, "risk_flag"),
            POSITION_KEY,
        )
        .groupBy("tenant_id", "container_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("shipments", "total_quantity", "overdue_shipments")
            ),
            F.max("slip_hours").alias("max_slip_hours"),
            F.count("risk_flag").alias("risk_positions"),
        )
    )
