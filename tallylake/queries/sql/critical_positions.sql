SELECT
    tenant_id, basis, product_sku, warehouse_code, _country, quantity, coverage_days, stock_status,
    row_number() OVER (PARTITION BY tenant_id, basis ORDER BY coverage_days, product_sku, warehouse_code)
        AS urgency_rank
FROM health_by_basis
WHERE stock_status IN ('CRITICAL', 'OUT_OF_STOCK')
