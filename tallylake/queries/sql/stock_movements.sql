SELECT
    *, greatest(previous_quantity::BIGINT - quantity, 0) AS used,
    greatest(quantity::BIGINT - previous_quantity, 0) AS received
FROM (
    SELECT
        tenant_id, product_sku, warehouse_code, extracted_at, _region, _country, quantity,
        lag(quantity) OVER (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY extracted_at)
            AS previous_quantity
    FROM series_entries
)
