WITH rebuilt AS (
    SELECT * REPLACE (TRY_CAST(quantity::BIGINT - reserved_qty AS INTEGER) AS available_qty)
    FROM parsed_readings
    WHERE quantity IS NOT NULL AND reserved_qty IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_sku, warehouse_code
        ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC, _landed_at DESC
    ) = 1
)
SELECT
    tenant_id, product_sku, warehouse_code, if(n.quantity IS NULL, 'removed', 'changed') AS change,
    o.quantity AS old_quantity, n.quantity AS new_quantity,
    o.reserved_qty AS old_reserved_qty, n.reserved_qty AS new_reserved_qty,
    o.available_qty AS old_available_qty, n.available_qty AS new_available_qty
FROM current_positions o LEFT JOIN rebuilt n USING (tenant_id, product_sku, warehouse_code)
WHERE [o.quantity, o.reserved_qty, o.available_qty] IS DISTINCT FROM [n.quantity, n.reserved_qty, n.available_qty]
