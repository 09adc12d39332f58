SELECT
    tenant_id, strftime(first_day, '%Y') AS gold_year, strftime(first_day, '%m') AS gold_month,
    lower(_region) AS region, product_sku, warehouse_code, _region, _country, quantity, reserved_qty, available_qty,
    greatest(quantity, 0) / 30 AS daily_demand_estimate, if(quantity > 0, 30, 0)::DOUBLE AS coverage_days,
    CASE WHEN quantity = 0 THEN 'OUT_OF_STOCK' WHEN quantity < 0 THEN 'CRITICAL' ELSE 'HEALTHY' END AS stock_status,
    quantity <= 0 AS risk_flag
FROM parsed_readings, range(DATE '2026-02-01', DATE '2026-06-01', INTERVAL 1 MONTH) months(first_day)
WHERE quantity IS NOT NULL AND _landed_at < first_day + INTERVAL 1 MONTH
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, product_sku, warehouse_code, first_day
    ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC, _landed_at DESC
) = 1
