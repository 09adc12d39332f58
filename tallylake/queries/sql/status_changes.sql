WITH shared AS (
    SELECT
        p.*, predicted_demand::HUGEINT AS units,
        30 * quantity::HUGEINT * count(*) OVER (PARTITION BY p.tenant_id, p.product_sku, _region, _country) AS worth
    FROM refreshed_positions p
    LEFT JOIN silver_forecasts f
        ON f.tenant_id = p.tenant_id AND f.product_sku = p.product_sku AND region = _region AND country = _country
        AND forecast_period = '2026-06' AND predicted_demand >= 0
), judged AS (
    SELECT *, CASE
        WHEN quantity = 0 THEN 'OUT_OF_STOCK'
        WHEN quantity < 0 OR 100 * worth < 705 * units THEN 'CRITICAL'
        WHEN 100 * worth < 1405 * units THEN 'LOW'
        WHEN 100 * worth >= 8995 * units THEN 'OVERSTOCKED'
        ELSE 'HEALTHY'
    END AS new_status
    FROM shared
)
SELECT
    tenant_id, product_sku, warehouse_code, stock_status AS old_status, new_status,
    o.quantity AS old_quantity, judged.quantity AS new_quantity
FROM judged LEFT JOIN forecast_coverage o USING (tenant_id, product_sku, warehouse_code)
WHERE stock_status IS DISTINCT FROM new_status
