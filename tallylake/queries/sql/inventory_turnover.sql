WITH spans AS (
    SELECT
        *, greatest(extracted_at, TIMESTAMP '2026-05-01') AS held_from,
        lead(extracted_at, 1, TIMESTAMP '2026-06-01') OVER (
            PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY extracted_at
        ) AS held_until
    FROM stock_movements
    WHERE extracted_at < TIMESTAMP '2026-06-01'
), products AS (
    SELECT
        tenant_id, product_sku, coalesce(sum(used) FILTER (extracted_at >= TIMESTAMP '2026-05-01'), 0)::BIGINT AS used,
        sum(greatest(quantity, 0)::HUGEINT * greatest(epoch_us(held_until) - epoch_us(held_from), 0)) / (31 * 86400e6)
            AS avg_stock
    FROM spans
    GROUP BY ALL
)
SELECT *, used / nullif(avg_stock, 0) AS turnover FROM products
