SELECT
    tenant_id, product_sku, _country, _region, total_quantity, avg_coverage_days,
    critical_warehouses, overstocked_warehouses
FROM gold_regional_summary
WHERE _region = 'westreach'
