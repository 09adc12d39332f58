"""Test batch jobs on a small lake: reruns, empty input, failures and restarts."""

from datetime import date

import pytest

from tallylake.functions.times import utc
from tallylake.operators.health import inventory_health
from tallylake.plans import refresh
from tallylake.plans.gold import (
    FORECAST_PREFIX,
    INVENTORY_HEALTH,
    REGIONAL_SUMMARY,
    STOCK_RISK,
    run_forecast_gold,
    run_gold,
)
from tallylake.plans.raw import UNNAMED_FOLDER, read_all_messages, run_raw_landing
from tallylake.plans.refresh import RefreshRun
from tallylake.plans.run_reports import GoldReport, RawReport
from tallylake.plans.serve import (
    DISPLAY_COLUMNS,
    get_dashboard_page,
    read_for_requests,
    read_view,
)
from tallylake.plans.silver import (
    merge_inventory,
    run_conform,
    run_silver,
    get_silver_table,
)
from tallylake.sources.lake import Lake, Table
from tallylake.sources.objects import FORECAST, INVENTORY
from tallylake.sources.registry import Field, Mapping, ObjectDefinition, Registry
from tallylake.sources.tables import create_local_df
from tallylake.sources.topics import ArchivedTopics
from tests.helpers import message, stock_message, table, collect_tuples, write_rows

MONDAY, TUESDAY = utc(2026, 6, 1), utc(2026, 6, 2)
REGISTRY = Registry({(tenant, "inventory"): INVENTORY for tenant in ("acme", "acme2")})


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), ["acme"])


@pytest.fixture
def topics_of(spark, tmp_path_factory):
    def archive_messages(*messages):
        path = tmp_path_factory.mktemp("topics") / "messages.parquet"
        write_rows(path, "topic_messages", messages)
        return ArchivedTopics(spark, str(path))

    return archive_messages


def test_next_day_refresh_overwrites_gold_and_clears_stale_risks(lake, topics_of):
    acme = lake.tenant("acme")
    monday_reports = RefreshRun(
        MONDAY,
        topics_of(stock_message(quantity=0), stock_message("B", quantity=5)),
        REGISTRY,
    ).run(lake)
    assert monday_reports["acme"].gold == GoldReport(
        {INVENTORY_HEALTH: 2, REGIONAL_SUMMARY: 2, STOCK_RISK: 1}, 1, 0, 5
    )
    restock_message = stock_message(quantity=7, at="2026-06-02", _country="ARDEN")
    tuesday_reports = RefreshRun(TUESDAY, topics_of(restock_message), REGISTRY).run(
        lake
    )
    assert tuesday_reports["acme"].gold == GoldReport(
        {INVENTORY_HEALTH: 2, REGIONAL_SUMMARY: 2, STOCK_RISK: 0}, 0, 0, 12
    )

    assert get_dashboard_page(acme, STOCK_RISK).count == 0
    assert set(get_silver_table(acme).read().columns) < set(
        read_view(acme, INVENTORY_HEALTH).columns
    )
    page = get_dashboard_page(
        acme,
        INVENTORY_HEALTH,
        {"country": "arden", "region": "", "no_such_column": "x"},
    )
    assert (page.count, collect_tuples(page.records)) == (
        1,
        [("acme", "B", "W1", "arden", 5, 30.0, "HEALTHY")],
    )


def test_unpublished_view_is_empty(lake):
    page = get_dashboard_page(
        lake.tenant("acme"), REGIONAL_SUMMARY, {"region": "north"}
    )
    assert (page.count, page.records.columns) == (
        0,
        ["tenant_id", *DISPLAY_COLUMNS[REGIONAL_SUMMARY]],
    )


def test_stage_is_retried_once_and_failed_run_resumes(
    spark, tmp_path, topics_of, monkeypatch
):
    lake = Lake(spark, str(tmp_path), ["acme", "acme2"])
    run = RefreshRun(
        MONDAY, topics_of(stock_message(), stock_message(tenant="acme2")), REGISTRY
    )
    original_rebuild = refresh.rebuild_inventory
    remaining_failures = {"acme": 2, "acme2": 1}

    def flaky_rebuild(tenant, *args):
        report = original_rebuild(tenant, *args)
        if remaining_failures[tenant.name]:
            remaining_failures[tenant.name] -= 1
            raise OSError("made to fail")
        return report

    monkeypatch.setattr(refresh, "rebuild_inventory", flaky_rebuild)
    with pytest.raises(OSError, match="made to fail"):
        run.run(lake)
    assert [folder.name for folder in (tmp_path / "gold" / "tenants").iterdir()] == [
        "acme2"
    ]

    resumed_report = run.run(lake)["acme"]
    assert (resumed_report.silver.rows_read, resumed_report.gold.total_quantity) == (
        1,
        10,
    )


def test_merge_keeps_latest_record_and_recovers_from_partial_write(
    spark, lake, topics_of, monkeypatch
):
    acme = lake.tenant("acme")
    silver_table = get_silver_table(acme)
    merge_inventory(
        acme,
        MONDAY,
        topics_of(
            stock_message("A", _country="belmar"),
            stock_message("B"),
            stock_message("C"),
        ),
    )
    batch = topics_of(
        stock_message("A", quantity=1),
        stock_message("B", quantity=2, at="2026-05-01"),
        stock_message("D"),
    )

    original_write = Table._write

    def fail_after_partial_write(self, df, day, mode):
        original_write(self, df.filter("product_sku = 'D'"), day, mode)
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write", fail_after_partial_write)
        merge_inventory(acme, MONDAY, batch)
    with pytest.raises(RuntimeError, match="not complete"):
        run_gold(lake, MONDAY)

    merge_inventory(acme, MONDAY, batch)
    written_rows = collect_tuples(
        spark.read.parquet(silver_table.path), "product_sku", "quantity", "country"
    )
    assert written_rows == [
        ("A", 1, "arden"),
        ("B", 10, "arden"),
        ("C", 10, "arden"),
        ("D", 10, "arden"),
    ]

    rows_before_replay = collect_tuples(silver_table.read_snapshot(date.max))
    actions_df = merge_inventory(acme, TUESDAY, batch)
    assert collect_tuples(actions_df, "product_sku", "action") == [
        ("A", "stale"),
        ("B", "stale"),
        ("C", "untouched"),
        ("D", "stale"),
    ]
    assert collect_tuples(silver_table.read_snapshot(date.max)) == rows_before_replay


def test_raw_landing_preserves_all_messages_from_all_topics(spark, tmp_path, topics_of):
    lake = Lake(spark, str(tmp_path), ["acme", UNNAMED_FOLDER])
    # The payload bytes and topic names are deliberately malformed.
    topics = topics_of(
        stock_message(),
        message(b"\xff\x00"),
        message("{}", "acme"),
        message("{}", "../x.y.z"),
    )
    reports = run_raw_landing(lake, MONDAY, topics)
    assert reports["acme"] == RawReport(
        {"erp.inventory": 1, f"{UNNAMED_FOLDER}.{UNNAMED_FOLDER}": 1},
        {"not_json_object": 1},
    )
    assert collect_tuples(
        lake.gather(read_all_messages, topics.read().schema)
    ) == collect_tuples(topics.read())


def test_new_object_requires_only_registry_entries(lake, topics_of):
    fields = (
        Field("door no", "integer", key=True),
        Field("day"),
        Field("is.open", "boolean"),
        Field("Day", key=True),
    )
    renames = {"door": "door no", "day": "day", "open": "is.open", "Day": "Day"}
    mappings = {"iot": tuple(Mapping(*names) for names in renames.items())}
    door = ObjectDefinition("DockDoor", fields, mappings)
    keyless = ObjectDefinition("Ping", fields[1:3], mappings)
    payload = {"door": 4, "day": "Monday", "open": "TRUE", "Day": 1}
    topics = topics_of(
        *(
            message(payload, f"acme.iot.{name}")
            for name in ("dockdoor", "ping", "unregistered")
        )
    )
    (conformed,) = run_conform(
        lake,
        MONDAY,
        topics,
        Registry({("acme", "dockdoor"): door, ("acme", "ping"): keyless}),
    )
    assert [row[:4] for row in collect_tuples(conformed.rows)] == [
        (4, "Monday", True, "1")
    ]


def test_forecast_views_coexist_with_base_views_and_enforce_authorized_scopes(
    spark, lake, topics_of
):
    acme = lake.tenant("acme")
    health_view = FORECAST_PREFIX + INVENTORY_HEALTH
    north_messages = [
        stock_message("A", quantity=900),
        stock_message("B", _country="belmar"),
    ]
    south_messages = [
        stock_message("C", _region="south"),
        stock_message("D", _region="south", _country="corin"),
    ]
    RefreshRun(MONDAY, topics_of(*north_messages, *south_messages), REGISTRY).run(lake)
    forecast = {
        "tenant_id": "acme",
        "product_sku": "A",
        "region": "north",
        "country": "arden",
        "predicted_demand": 30,
    }
    forecasts_df = table(
        spark, "forecast_records", [forecast | {"forecast_period": "2026-06"}]
    )
    get_silver_table(acme, FORECAST).replace(forecasts_df, MONDAY)
    expected_report = GoldReport(
        {INVENTORY_HEALTH: 4, REGIONAL_SUMMARY: 4, STOCK_RISK: 1}, 0, 1, 930
    )
    assert run_forecast_gold(lake, MONDAY, "2026-06") == {"acme": expected_report}
    assert get_dashboard_page(acme, STOCK_RISK).count == 0
    page = get_dashboard_page(acme, FORECAST_PREFIX + STOCK_RISK, {"country": "arden"})
    assert collect_tuples(page.records) == [
        ("acme", "A", "W1", "arden", 900, 900.0, "OVERSTOCKED")
    ]

    columns = ("tenant_id", "decision", "scope_level", "scope_value")
    requests = [
        ("acme", "allowed", "region", "North"),
        ("acme", "allowed", "country", "arden"),
    ]
    requests += [
        ("acme", "too_wide", None, None),
        ("../acme", "allowed", "global", None),
    ]
    decisions_df = create_local_df(
        spark,
        [dict(zip(columns, request)) for request in requests],
        " string, ".join(columns) + " string",
    )
    visible_df = read_for_requests(lake, health_view, decisions_df)
    assert collect_tuples(visible_df, "product_sku") == [("A",), ("B",), ("C",)]
    assert not any("corin" in file for file in visible_df.inputFiles())
