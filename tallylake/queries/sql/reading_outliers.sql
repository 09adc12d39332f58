WITH centred AS (
    SELECT
        tenant_id, product_sku, warehouse_code, extracted_at, quantity,
        median(quantity::DOUBLE) OVER position AS median_quantity
    FROM series_entries
    WHERE quantity > 0
    WINDOW position AS (PARTITION BY tenant_id, product_sku, warehouse_code)
    QUALIFY count(*) OVER position >= 8
)
SELECT *, median(abs(quantity - median_quantity)) OVER (PARTITION BY tenant_id, product_sku, warehouse_code)
    AS median_deviation
FROM centred
QUALIFY abs(quantity - median_quantity) > 20 * greatest(median_deviation, 1)
