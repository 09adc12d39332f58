"""Tests for registry object definitions and for conforming records and payloads to them."""

from dataclasses import replace
from datetime import datetime

import pytest

from tallylake.operators.conform import get_current_purchase_orders, get_latest_versions
from tallylake.operators.mapping import get_current_objects, map_payloads
from tallylake.operators.positions import (
    get_current_positions,
    get_positions_with_defaults,
)
from tallylake.sources.objects import INVENTORY, PRODUCT, build_inventory_definition
from tallylake.sources.registry import Field, Mapping, ObjectDefinition, Registry
from tests.helpers import message, table, collect_tuples


def test_keeps_latest_mapping_per_source_then_per_target():
    mappings = (
        Mapping("a", "x"),
        Mapping("b", "y"),
        Mapping("a", "y"),
        Mapping("c", "z"),
        Mapping("C", "w"),
    )
    definition = ObjectDefinition("Thing", mappings={"erp": mappings})
    assert {
        target: mapping.source
        for target, mapping in definition.mappings_by_target("erp").items()
    } == {
        "y": "a",
        "z": "c",
        "w": "C",
    }
    assert list(definition.mappings_by_target("erp", ignore_case=True)) == ["y", "w"]
    assert definition.mappings_by_target("wms") == {}


def test_latest_field_declaration_takes_precedence(spark):
    base_field = {"tenant_id": "acme", "object_name": "Note", "field_name": "refund"}
    fields = [
        {**base_field, "field_id": 9, "data_type": "float"},
        {**base_field, "field_id": 2, "data_type": "integer", "is_required": True},
    ]
    registry = Registry.load(
        table(spark, "object_fields", fields), table(spark, "source_mappings", [])
    )
    assert registry.definition("acme", "note") == ObjectDefinition(
        "Note", (Field("refund", "float"),)
    )
    assert registry.definition("other", "Note").fields == ()
    with pytest.raises(KeyError):
        registry.definition("acme", "Note").with_field("misspelt", required=True)


def test_keeps_versions_with_invalid_optional_values(spark):
    base_product = {
        "tenant_id": "acme",
        "sku": "A",
        "product_name": "",
        "category": "Lamps",
        "brand": "B",
    }
    versions = [
        {
            **base_product,
            "record_id": 1,
            "unit_cost": "2.50",
            "_extracted_at": "2026-01-01",
        },
        {
            **base_product,
            "record_id": 2,
            "unit_cost": "tbd",
            "model_year": " 2024",
            "_extracted_at": "2026-01-01",
        },
        {**base_product, "record_id": 3, "brand": None, "_extracted_at": "2026-02-01"},
    ]
    latest_df = get_latest_versions(table(spark, "product_records", versions), PRODUCT)
    assert collect_tuples(latest_df, "record_id", "unit_cost", "model_year") == [
        (2, None, 2024)
    ]


def test_order_milestones_come_from_all_valid_versions(spark):
    base_order = {
        "tenant_id": "acme",
        "po_number": "1",
        "supplier_id": "S",
        "product_sku": "A",
        "quantity": 1,
        "country": "",
    }
    history = [
        (None, "received"),
        ("2026-01-01", "open"),
        ("2026-01-05", " Received "),
        ("2026-01-09", "CONFIRMED"),
    ]
    versions = [
        {**base_order, "record_id": n, "_extracted_at": ts, "status": status}
        for n, (ts, status) in enumerate(history)
    ]
    current_df = get_current_purchase_orders(
        table(spark, "purchase_order_records", versions)
    )
    assert collect_tuples(current_df, "is_open", "ordered_at", "received_at") == [
        (True, datetime(2026, 1, 1), datetime(2026, 1, 5))
    ]


@pytest.mark.parametrize(
    ("transform", "declared_type", "cases"),
    [
        (None, "integer", [({"a": " 3"}, 3), ({"a": 3.5}, None), ({"A": 3}, None)]),
        (
            "a * b + 1",
            "integer",
            [
                ({"a": 2, "b": 3}, 7),
                ({"a": 1.5, "b": 3}, None),
                ({"a": "many", "b": 3}, None),
                ({"a": True, "b": 3}, None),
                ({"a": 2**32, "b": 2**32}, None),
                ({"a": 10**30, "b": 10**30}, None),
                ({"a": 2}, None),
            ],
        ),
        ("a / b", "float", [({"a": 3, "b": 2}, 1.5), ({"a": 3, "b": 0}, None)]),
        (
            "CASE WHEN `the unit` = 'b' THEN a * 12 ELSE a END",
            "integer",
            [({"a": 2, "the unit": "b"}, 24), ({"a": 2}, 2)],
        ),
        (
            "upper(trim(topic))",
            "string",
            [({"topic": " x "}, "X"), ({"topic": 12}, "12"), ({}, None)],
        ),
        (
            "a / b",
            "string",
            [
                ({"a": 1, "b": 3}, "0.3333333333333333"),
                ({"a": 1, "b": 4_000_000}, "2.5E-7"),
            ],
        ),
        (
            "CAST(a AS int) + cast(b as int)",
            "integer",
            [({"a": 1, "b": 2}, 3), ({"a": "1", "b": 2.7}, 3)],
        ),
        (
            "a + A",
            "integer",
            [({"a": 1, "A": 20}, 21), ({"a": "3", "A": "4"}, 7), ({"a": 1}, None)],
        ),
        (
            "dims.w * 2",
            "integer",
            [({"dims": {"w": 4, "W": 9, "unit": "cm"}}, 8), ({"dims": 4}, None)],
        ),
        (
            "size(a)",
            "integer",
            [({"a": [5, 6, 7]}, 3), ({"a": ["x", {"y": 1}]}, 2), ({"a": "text"}, None)],
        ),
        (
            "aggregate(a, 0L, (sum, x) -> sum + x) + b[0].n",
            "integer",
            [({"a": [1, 2], "b": [{"n": 10}]}, 13)],
        ),
        (
            " + ".join(f"size({name})" for name in "abcdefgh"),
            "integer",
            [(dict.fromkeys("abcdefgh", [1, 2]), 16)],
        ),
        ("size(concat(a, b, c, d))", "integer", [(dict.fromkeys("abcd", [1, 2]), 8)]),
        (
            "size(a) + size(b) + size(c) + size(d) + size(e + 1)",
            "integer",
            [(dict.fromkeys("abcde", [1]), None)],
        ),
        ("size(a) + a['k']", "integer", [({"a": {"k": 5, "note": "text"}}, 7)]),
        (
            "to_date(to_timestamp(a, 'dd.MM.yyyy'))",
            "string",
            [({"a": "01.02.2026"}, "2026-02-01"), ({"a": 5}, None)],
        ),
        (
            "CAST(a AS boolean)",
            "boolean",
            [({"a": "yes"}, True), ({"a": 0}, False), ({"a": True}, True)],
        ),
        ("to_number(a, '999')", "integer", [({"a": "12"}, 12), ({"a": "many"}, None)]),
        (
            "if(ok, a, raise_error('bad'))",
            "integer",
            [({"ok": True, "a": 5}, 5), ({"ok": False, "a": 5}, None)],
        ),
        (
            "a > b AND c > d",
            "boolean",
            [({"a": 10, "b": 9, "c": "9", "d": "10"}, True)],
        ),
        (
            "concat(user, '/user/', a)",
            "string",
            [({"user": "kim", "a": 12345678.5}, "kim/user/12345678.5")],
        ),
        ("sum(a)", "integer", [({"a": 1}, None)]),
        ("'fixed'", "string", [({}, "fixed")]),
        ("no_such_function(a", "string", [({"a": 1}, None)]),
    ],
)
def test_transforms_use_json_types_and_return_null_on_error(
    spark, transform, declared_type, cases
):
    definition = ObjectDefinition(
        "Thing", (Field("a", declared_type),), {"wms": (Mapping("a", "a", transform),)}
    )
    messages_df = table(
        spark,
        "topic_messages",
        [*(message(payload) for payload, _ in cases), message("[]")],
    )
    mapped_df = map_payloads(messages_df, definition, "wms")
    assert [value for _, value in collect_tuples(mapped_df, "_offset", "a")] == [
        expected for _, expected in cases
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_deduplicates_across_sources_without_chaining_mappings(spark):
    fields = (Field("a", key=True), Field("b", "integer", required=True))
    swapped = ObjectDefinition(
        "Thing", fields, {"one": (Mapping("b", "a"), Mapping("a", "b"))}
    )
    definition = replace(
        swapped,
        mappings={**swapped.mappings, "two": (Mapping("k", "a"), Mapping("v", "b"))},
    )
    payloads_by_source = {
        "one": [{"b": "x", "a": 1, "_extracted_at": "2026-01-02"}, {"b": "y", "a": 2}],
        "two": [
            {"k": "x", "v": 3, "_extracted_at": "2026-01-01"},
            {"k": "y", "v": 4},
            {"k": "y", "v": "bad"},
        ],
    }
    messages_by_source = {
        source: table(
            spark,
            "topic_messages",
            [message(payload, f"acme.{source}.thing") for payload in payloads],
        )
        for source, payloads in payloads_by_source.items()
    }
    assert collect_tuples(
        get_current_objects(messages_by_source, definition), "a", "b"
    ) == [("x", 1), ("y", 4)]


def test_mapping_is_lazy_and_parses_each_payload_once(spark, capsys):
    definition = ObjectDefinition(
        "Thing", (Field("a", "integer"),), {"wms": (Mapping("a", "a", "a * b + c"),)}
    )
    unreadable_df = spark.range(1).selectExpr(
        "'t'", "0", "id", "CAST(raise_error('read') AS binary)"
    )
    unreadable_df = unreadable_df.toDF(
        "topic", "msg_partition", "msg_offset", "msg_value"
    )
    map_payloads(unreadable_df, definition, "wms").explain()
    assert capsys.readouterr().out.count("from_json") == 1
