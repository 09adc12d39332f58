WITH default_texts AS (
    SELECT
        tenant_id,
        max(default_value) FILTER (field_name = 'product_sku') AS sku,
        max(default_value) FILTER (field_name = 'warehouse_code') AS code,
        max(default_value) FILTER (field_name = 'quantity') AS stock,
        max(default_value) FILTER (field_name = 'reserved_qty') AS reserved,
        max(default_value) FILTER (field_name = 'available_qty') AS available,
        max(default_value) FILTER (field_name = 'last_counted') AS counted
    FROM declared_fields
    WHERE object_name = 'Inventory'
    GROUP BY ALL
), filled AS (
    SELECT * REPLACE (
        coalesce(product_sku, sku) AS product_sku, coalesce(warehouse_code, code) AS warehouse_code,
        coalesce(quantity, int_text(stock)) AS quantity, coalesce(reserved_qty, int_text(reserved)) AS reserved_qty,
        coalesce(available_qty, int_text(available)) AS available_qty,
        coalesce(last_counted, time_text(counted)) AS last_counted
    ),
    list_count([r.product_sku, r.warehouse_code]) + list_count([r.quantity, r.reserved_qty, r.available_qty])
        + list_count([r.last_counted]) AS sent_fields
    FROM mapped_readings r LEFT JOIN default_texts USING (tenant_id)
)
SELECT
    tenant_id, product_sku, warehouse_code, quantity, reserved_qty,
    coalesce(available_qty, TRY_CAST(quantity::BIGINT - reserved_qty AS INTEGER)) AS available_qty, last_counted,
    (3 + list_count([reserved_qty, filled.available_qty]) + list_count([last_counted]) - sent_fields)::INTEGER
        AS defaults_used
FROM filled
WHERE msg_time IS NULL AND product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, product_sku, warehouse_code
    ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC, _landed_at DESC
) = 1
