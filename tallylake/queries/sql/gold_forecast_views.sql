SELECT
    tenant_id, view_name, product_sku, warehouse_code, _region, _country, quantity, reserved_qty, available_qty,
    demand_source, daily_demand, coverage_days, stock_status, risk_flag
FROM covered_positions, (VALUES ('inventory_health'), ('stock_risk')) views(view_name)
WHERE view_name = 'inventory_health' OR stock_status IN ('CRITICAL', 'OUT_OF_STOCK', 'OVERSTOCKED')
UNION ALL BY NAME
SELECT
    tenant_id, 'regional_summary' AS view_name, product_sku, _region, _country, total_quantity AS quantity,
    total_reserved AS reserved_qty, total_available AS available_qty, avg_coverage_days AS coverage_days,
    region_stock_status AS stock_status, min_coverage_days, max_coverage_days, warehouse_count, critical_warehouses,
    overstocked_warehouses
FROM org_rollup
WHERE org_level = 'country'
