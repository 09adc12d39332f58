SELECT
    tenant_id, product_sku, warehouse_code, _region, _country, quantity,
    demand_source, daily_demand, coverage_days, stock_status, risk_flag
FROM covered_positions
