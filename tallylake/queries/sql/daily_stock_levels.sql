WITH position_days AS (
    SELECT *, unnest(generate_series(DATE '2026-02-01', DATE '2026-05-31', INTERVAL 1 DAY))::DATE AS stock_date
    FROM (SELECT DISTINCT tenant_id, product_sku, warehouse_code FROM series_entries)
)
SELECT
    d.tenant_id, d.warehouse_code, stock_date, count(*) AS positions, sum(quantity)::BIGINT AS total_quantity,
    count(*) FILTER (quantity <= 0) AS empty_positions,
    count(*) FILTER (extracted_at::DATE = stock_date) AS reported_positions
FROM position_days d ASOF JOIN series_entries e
    ON e.tenant_id = d.tenant_id AND e.product_sku = d.product_sku AND e.warehouse_code = d.warehouse_code
    AND extracted_at < stock_date + INTERVAL 1 DAY
GROUP BY ALL
