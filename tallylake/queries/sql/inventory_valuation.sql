SELECT
    c.tenant_id, _country, category, stock_status, count(*) AS positions,
    count(*) FILTER (unit_cost IS NULL) AS unpriced_positions, sum(quantity)::BIGINT AS total_quantity,
    coalesce(sum(quantity * round(unit_cost::DOUBLE * 100)::BIGINT), 0)::BIGINT AS value_cents
FROM forecast_coverage c LEFT JOIN silver_products p ON p.tenant_id = c.tenant_id AND sku = product_sku
GROUP BY ALL
