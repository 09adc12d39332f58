WITH recent AS (
    SELECT tenant_id, product_sku, warehouse_code, sum(used) AS units, count(*) AS entries
    FROM stock_movements
    WHERE extracted_at >= TIMESTAMP '2026-05-02' AND extracted_at < TIMESTAMP '2026-06-01'
    GROUP BY ALL
)
SELECT
    tenant_id, product_sku, warehouse_code, quantity, coalesce(units, 0)::BIGINT AS used,
    CASE WHEN quantity <= 0 THEN 0 WHEN units > 0 THEN (600 * quantity::HUGEINT + units) // (2 * units) END / 10
        AS coverage_days,
    CASE
        WHEN quantity = 0 THEN 'OUT_OF_STOCK'
        WHEN coverage_days <= 7 THEN 'CRITICAL'
        WHEN coverage_days <= 14 THEN 'LOW'
        WHEN coverage_days IS NULL OR coverage_days >= 90 THEN 'OVERSTOCKED'
        ELSE 'HEALTHY'
    END AS stock_status,
    coverage_days IS NULL AND coalesce(entries, 0) >= 2 AS is_idle
FROM current_positions LEFT JOIN recent USING (tenant_id, product_sku, warehouse_code)
