WITH marked AS (
    SELECT *, [quantity, reserved_qty] IS DISTINCT FROM lag([quantity, reserved_qty]) OVER series AS starts
    FROM series_entries
    WINDOW series AS (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY extracted_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY extracted_at
    ) AS version
    FROM marked
)
SELECT
    tenant_id, product_sku, warehouse_code, version, min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY version) AS valid_to,
    quantity, reserved_qty, count(*) AS entries
FROM numbered
GROUP BY tenant_id, product_sku, warehouse_code, version, quantity, reserved_qty
