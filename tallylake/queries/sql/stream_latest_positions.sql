SELECT
    tenant_id, product_sku, warehouse_code, quantity, reserved_qty, available_qty, last_counted,
    _region, _country, extracted_at, _partition, _offset
FROM landed_messages
WHERE quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, product_sku, warehouse_code
    ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC
) = 1
