WITH entries AS (
    SELECT *, min(extracted_at) FILTER (quantity > 0) OVER (
        PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY extracted_at DESC
    ) AS ended_at
    FROM series_entries
)
SELECT
    tenant_id, product_sku, warehouse_code, min(extracted_at) AS started_at, ended_at,
    (epoch_us(ended_at) - epoch_us(min(extracted_at))) / 3600e6 AS duration_hours,
    count(*) AS entries, min(quantity) AS lowest_quantity
FROM entries
WHERE quantity <= 0
GROUP BY tenant_id, product_sku, warehouse_code, ended_at
