SELECT
    tenant_id, product_sku, warehouse_code,
    CASE count(*) OVER position
        WHEN 1 THEN if(is_stored, 'untouched', 'inserted')
        ELSE if(is_stored, 'stale', 'updated')
    END AS action,
    _region, _country, quantity, reserved_qty, available_qty, extracted_at,
    max(quantity) FILTER (is_stored) OVER position AS previous_quantity
FROM (
    SELECT *, true AS is_stored FROM current_positions
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM stream_latest_positions
)
WINDOW position AS (PARTITION BY tenant_id, product_sku, warehouse_code)
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, product_sku, warehouse_code
    ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC, is_stored DESC
) = 1
