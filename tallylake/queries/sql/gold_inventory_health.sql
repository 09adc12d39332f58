SELECT
    tenant_id, product_sku, warehouse_code, _region, _country, quantity, reserved_qty, available_qty,
    greatest(quantity, 0) / 30 AS daily_demand_estimate, if(quantity > 0, 30, 0)::DOUBLE AS coverage_days,
    CASE WHEN quantity = 0 THEN 'OUT_OF_STOCK' WHEN quantity < 0 THEN 'CRITICAL' ELSE 'HEALTHY' END AS stock_status,
    quantity <= 0 AS risk_flag
FROM current_positions
