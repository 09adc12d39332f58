"""Test stock coverage, statuses and supply plans using small examples and reference simulations."""

import random
from datetime import date
from fractions import Fraction
from math import ceil

from pyspark.sql import functions as F

from tallylake.functions.coverage import Thresholds
from tallylake.functions.times import utc
from tallylake.operators.health import (
    GoldViews,
    compute_forecast_coverage,
    inventory_health,
    build_org_rollup,
    with_coverage,
)
from tallylake.operators.retrieval import build_fallback_sections
from tallylake.operators.supply import projected_stockout, transfer_plan
from tallylake.sources.tables import create_local_df
from tests.helpers import records, collect_tuples

MARKET = {"tenant_id": "acme", "_region": "north", "_country": "arden"}
MARKET_SCHEMA = "tenant_id string, _region string, _country string, product_sku string"


def positions(spark, **quantities_by_sku):
    rows = [
        {
            **MARKET,
            "product_sku": sku,
            "warehouse_code": f"W{i:03}",
            "quantity": quantity,
        }
        for sku, quantities in quantities_by_sku.items()
        for i, quantity in enumerate(quantities)
    ]
    return create_local_df(
        spark,
        rows,
        f"{MARKET_SCHEMA}, warehouse_code string, quantity int, reserved_qty int, available_qty int",
    )


def demand(spark, **units_by_sku):
    rows = [
        {**MARKET, "product_sku": sku, "predicted_demand": units}
        for sku, units in units_by_sku.items()
    ]
    return create_local_df(spark, rows, f"{MARKET_SCHEMA}, predicted_demand int")


def test_thresholds_apply_after_rounding_coverage_half_up(spark):
    expected = [
        (-5, 0.0, "CRITICAL", True),
        (0, 0.0, "OUT_OF_STOCK", True),
        (704, 7.0, "CRITICAL", True),
        (705, 7.1, "LOW", False),
        (1404, 14.0, "LOW", False),
        (1405, 14.1, "HEALTHY", False),
        (8994, 89.9, "HEALTHY", False),
        (8995, 90.0, "OVERSTOCKED", False),
    ]
    stock_df = positions(spark, A=[quantity for quantity, *_ in expected])
    coverage_df = compute_forecast_coverage(
        stock_df, demand(spark, A=100 * 30 * len(expected))
    )
    assert (
        collect_tuples(
            coverage_df, "quantity", "coverage_days", "stock_status", "risk_flag"
        )
        == expected
    )


def test_zero_demand_is_overstocked_and_missing_forecast_defaults_to_30_days(spark):
    coverage_df = compute_forecast_coverage(
        positions(spark, A=[5], B=[5]), demand(spark, A=0)
    )
    assert collect_tuples(
        coverage_df,
        "product_sku",
        "demand_source",
        "coverage_days",
        "stock_status",
        "risk_flag",
    ) == [
        ("A", "forecast", None, "OVERSTOCKED", False),
        ("B", "default", 30.0, "HEALTHY", False),
    ]
    assert set(
        collect_tuples(
            build_org_rollup(coverage_df), "product_sku", "region_stock_status"
        )
    ) == {("A", "OVERSTOCKED"), ("B", "HEALTHY")}


def test_coverage_does_not_overflow_for_large_market(spark):
    coverage_df = with_coverage(
        positions(spark, A=[2**31 - 1]),
        F.lit(2**31 - 1),
        F.lit(30 * 10**10),
        Thresholds(),
    )
    assert collect_tuples(coverage_df, "coverage_days") == [(3e11,)]


def test_out_of_stock_warehouse_marks_region_critical_but_is_excluded_from_critical_count(
    spark,
):
    views = GoldViews.of(
        inventory_health(positions(spark, A=[2**31 - 1, 2**31 - 1, 0], B=[-5]))
    )
    columns = (
        "product_sku",
        "total_quantity",
        "total_reserved",
        "avg_coverage_days",
        "critical_warehouses",
    )
    assert collect_tuples(views.regional_summary, *columns, "region_stock_status") == [
        ("A", 2**32 - 2, None, 20.0, 0, "CRITICAL"),
        ("B", -5, None, 0.0, 1, "CRITICAL"),
    ]
    assert collect_tuples(views.stock_risk, "quantity") == [(-5,), (0,)]


def test_sections_fall_back_independently(spark):
    sections_df = build_fallback_sections(inventory_health(positions(spark, A=[0, 9])))
    assert collect_tuples(sections_df, "section", "quantity", "is_fallback") == [
        ("overstocked", 0, True),
        ("overstocked", 9, True),
        ("stock_risk", 0, False),
    ]


def simulate_transfers(rows):
    def surplus(row):
        return row["quantity"] - ceil(
            30 * Fraction(row["demand_units"], row["demand_days"])
        )

    overstocked = (row for row in rows if row["stock_status"] == "OVERSTOCKED")
    surplus_by_warehouse = {
        row["warehouse_code"]: surplus(row)
        for row in sorted(overstocked, key=lambda r: (-surplus(r), r["warehouse_code"]))
    }
    understocked = (
        row
        for row in rows
        if row["stock_status"] in ("OUT_OF_STOCK", "CRITICAL", "LOW")
    )
    for row in sorted(
        understocked, key=lambda r: (r["coverage_days"], r["warehouse_code"])
    ):
        shortfall = -surplus(row)
        for source in surplus_by_warehouse:
            transfer_qty = min(shortfall, surplus_by_warehouse[source])
            if transfer_qty > 0:
                surplus_by_warehouse[source] -= transfer_qty
                shortfall -= transfer_qty
                yield row["product_sku"], source, row["warehouse_code"], transfer_qty


def test_transfer_plan_matches_sequential_greedy_allocation(spark, cut_small_groups):
    choices = random.Random(3).choices
    stock_df = positions(
        spark,
        A=choices([-10, 0, 0, 2, 4, 10, 30, 40], k=120),
        B=choices([0, 500], k=40),
        C=[0, 0],
        D=[7, -2],
        E=[-10, 30],
    )
    coverage_df = compute_forecast_coverage(
        stock_df, demand(spark, A=1200, B=401, C=9, D=0, E=20)
    )
    rows = records(coverage_df)
    expected = [
        transfer
        for sku in "ABCDE"
        for transfer in simulate_transfers([r for r in rows if r["product_sku"] == sku])
    ]
    assert collect_tuples(
        transfer_plan(coverage_df).drop("tenant_id", "_region")
    ) == sorted(expected)


def test_shipment_delays_stockout_only_if_it_arrives_by_stockout_date(spark):
    coverage_df = compute_forecast_coverage(
        positions(spark, A=[10, 10, -5, 30, 10]), demand(spark, A=150)
    )
    arrivals = [
        ("W000", utc(2026, 6, 11, 23)),
        ("W001", utc(2026, 6, 12)),
        ("W002", utc(2026, 4, 1)),
        ("W004", utc(2026, 7, 1)),
    ]
    shipments_df = create_local_df(
        spark,
        [
            {
                **MARKET,
                "product_sku": "A",
                "destination_warehouse": code,
                "eta": eta,
                "quantity": 8,
                "is_open": True,
            }
            for code, eta in arrivals
        ],
        f"{MARKET_SCHEMA}, destination_warehouse string, eta timestamp, quantity int, is_open boolean",
    )
    projected_df = projected_stockout(coverage_df, shipments_df, "2026-06")
    assert collect_tuples(
        projected_df,
        "warehouse_code",
        "inbound_quantity",
        "stockout_date",
        "unaided_stockout_date",
    ) == [
        ("W000", 8, date(2026, 6, 19), date(2026, 6, 11)),
        ("W001", 8, date(2026, 6, 11), date(2026, 6, 11)),
        ("W002", 8, date(2026, 6, 4), date(2026, 6, 1)),
        ("W003", 0, None, None),
        ("W004", 0, date(2026, 6, 11), date(2026, 6, 11)),
    ]
