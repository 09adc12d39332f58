"""Test queries against hand-calculated results for edge-case inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import count

import pytest
from tallylake.queries.catalog import QUERIES
from tests.helpers import assert_same_rows, collect_tuples, write_tables

# Query name -> (input tables, expected rows without tenant_id).
EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}

_record_ids = count()


def example(build: Callable[[], tuple[dict, list[tuple]]]) -> None:
    EXAMPLES[build.__name__] = build()


def record(at: str | None = "2026-01-01", **fields) -> dict:
    return {
        "record_id": next(_record_ids),
        "tenant_id": "acme",
        "_extracted_at": at,
        **fields,
    }


def product(sku: str, unit_cost: str | None, **fields) -> dict:
    return record(
        sku=sku,
        product_name="Lamp",
        category="Lamps",
        brand="Lux",
        unit_cost=unit_cost,
        **fields
    )


def warehouse(code: str, **fields) -> dict:
    return record(
        lgort=code, lgobe="Depot", land1="ARDEN", regio="north", lgtyp="DC", **fields
    )


def forecast(
    sku: str, demand: int, period: str = "2026-06", region: str = "north", **fields
) -> dict:
    location = {"region": region, "country": "arden"}
    return record(
        product_sku=sku,
        forecast_period=period,
        predicted_demand=demand,
        **location,
        **fields
    )


def order(
    po_number: str,
    status: str,
    at: str,
    due_at: str | None = None,
    quantity: int = 5,
    sku: str = "A",
) -> dict:
    base_fields = {"supplier_id": "S", "country": "arden", "product_sku": sku}
    return record(
        at,
        po_number=po_number,
        status=status,
        expected_delivery=due_at,
        quantity=quantity,
        **base_fields
    )


def shipment(
    shipment_id: str, status: str = "in_transit", destination: str = "W1", **fields
) -> dict:
    base_fields = {
        "origin_warehouse": "W0",
        "product_sku": "A",
        "quantity": 4,
        "container_id": "C1",
    }
    return record(
        shipment_id=shipment_id,
        status=status,
        destination_warehouse=destination,
        **base_fields,
        **fields
    )


def may_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 5, day, hour)


_SITE = {
    "unit_id": "site",
    "tenant_id": "acme",
    "is_active": True,
    "country": "Arden",
    "warehouse_code": "W1",
}


@example
def supplier_performance():
    orders = [
        order("on the dot", "open", "2026-05-01", "2026-05-02"),
        order("on the dot", "received", "2026-05-04", "2026-05-04"),
        order("undated", "received", "2026-05-04"),
        order("overdue", "confirmed", "2026-05-01", "2026-05-31T23:59:59", 7),
        order("due now", "open", "2026-05-01", "2026-06-01"),
    ]
    return {"purchase_order_records": orders}, [("S", 4, 2, 1, 1.5, 1, 7)]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future per selected example. Queries on tiny tables mostly wait, so they run concurrently."""

    def run_example(name: str, input_dir) -> list[tuple]:
        return collect_tuples(
            QUERIES[name](spark, write_tables(input_dir, **EXAMPLES[name][0])).drop(
                "tenant_id"
            )
        )

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_gives_the_worked_result
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = (item.callspec.params["name"] for item in selected_tests)
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_gives_the_worked_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
