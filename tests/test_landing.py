"""Test message decoding. The malformed payloads are synthetic test data."""

from pyspark.sql import functions as F

from tallylake.operators.landing import (
    build_bronze_readings,
    with_reject_reason,
)
from tallylake.operators.quality import detect_schema_drift, audit_tenant_isolation
from tests.helpers import message, stock_message, table, collect_tuples

COMPLETE_PAYLOAD = (
    '{"MATNR": "A", "LGORT": "W1", "_region": "north", "_country": "arden"}'
)


def land(spark, messages):
    return build_bronze_readings(
        table(spark, "topic_messages", messages), F.col("msg_time")
    )


def test_quantity_must_be_32_bit_json_integer(spark):
    quantity_by_sku = {
        "plain": -7,
        "quoted": "7",
        "fraction": 7.0,
        "huge": 2**31,
        "nested": {"LABST": 7},
        "null": None,
    }
    bronze_df = land(
        spark,
        [
            stock_message(sku, quantity=quantity, EINME=1)
            for sku, quantity in quantity_by_sku.items()
        ],
    )
    assert collect_tuples(bronze_df, "matnr", "labst", "einme") == sorted(
        (sku, -7 if sku == "plain" else None, 1) for sku in quantity_by_sku
    )


def test_tenant_is_derived_from_topic_and_numbers_are_cast_to_strings(spark):
    messages = [
        stock_message(4711, "", _tenant_id="other"),
        message(COMPLETE_PAYLOAD, "acme.wms.inventory"),
        message(COMPLETE_PAYLOAD, "acme.other.erp.inventory"),
    ]
    assert collect_tuples(
        land(spark, messages), "tenant_id", "matnr", "lgort", "_tenant_id"
    ) == [("acme", "4711", "", "other")]


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    payload = """{"x": [{"y": 0.5}], "MATNR": 12345678.5, "LGORT" : -1.50e+3, "LABST": 2.0, "EINME": 3,
        "DLINL": {"at":1.5}, "_region": "a\\": 1.5", "_country": 123456789012345678901234567890}"""
    bronze_df = land(spark, [message(payload)])
    assert collect_tuples(
        bronze_df, "matnr", "lgort", "labst", "einme", "dlinl", "_region", "_country"
    ) == [
        (
            "12345678.5",
            "-1.50e+3",
            None,
            3,
            '{"at":1.5}',
            'a": 1.5',
            "123456789012345678901234567890",
        )
    ]


def test_reject_reasons_are_consistent_with_bronze_output(spark):
    reason_by_payload = {
        COMPLETE_PAYLOAD: None,
        f"\n{COMPLETE_PAYLOAD}\n": None,
        None: "no_payload",
        "": "no_payload",
        " ": "not_json_object",
        "null": "not_json_object",
        f"[{COMPLETE_PAYLOAD}]": "not_json_object",
        COMPLETE_PAYLOAD[:-1]: "not_json_object",
        COMPLETE_PAYLOAD + " junk": "not_json_object",
        COMPLETE_PAYLOAD + ",{}] junk": "not_json_object",
        COMPLETE_PAYLOAD + ",null]": "not_json_object",
        COMPLETE_PAYLOAD[:-1] + ', "a": 1.5, 2.5: 1}': "not_json_object",
        COMPLETE_PAYLOAD + "," + COMPLETE_PAYLOAD: "not_json_object",
        COMPLETE_PAYLOAD.replace('"', "'"): "not_json_object",
        COMPLETE_PAYLOAD.encode().replace(b"W1", b"\xff"): "not_json_object",
        COMPLETE_PAYLOAD.replace("MATNR", "matnr"): "missing_key",
        COMPLETE_PAYLOAD.replace('"arden"', "null"): "missing_place",
    }
    messages = [
        *map(message, reason_by_payload),
        message("{}", "acme.iot.door"),
        message("[]", "acme.iot.door"),
    ]
    validated_df = with_reject_reason(table(spark, "topic_messages", messages))
    assert [
        reason
        for _, reason in collect_tuples(validated_df, "msg_offset", "_reject_reason")
    ] == [*reason_by_payload.values(), None, "not_json_object"]
    assert land(spark, messages).count() == 2


def test_schema_drift_uses_last_value_of_duplicate_json_keys(spark):
    payloads = [
        '{"a": 1, "a": "1", "": "true", "_t": {"x": 1, "x": 2}}',
        '{"a": null, "A": false, "_t": "\\":["}',
        "{}",
        "5",
    ]
    mapping = {
        "tenant_id": "acme",
        "object_name": "Inventory",
        "source_system": "erp",
        "target_field": "quantity",
    }
    mappings = [{**mapping, "source_field": name} for name in ("a", "a", "never")]
    drift_df = detect_schema_drift(
        table(spark, "topic_messages", map(message, payloads)),
        table(spark, "source_mappings", mappings),
    )
    assert collect_tuples(drift_df.drop("topic")) == [
        ("", "unmapped", 1, 0, 0, 0, 0, 2),
        ("A", "unmapped", 0, 0, 1, 0, 0, 2),
        ("_t", "tag", 1, 0, 0, 1, 0, 1),
        ("a", "mapped", 1, 0, 0, 0, 1, 1),
        ("never", "absent", 0, 0, 0, 0, 0, 3),
    ]
