SELECT tenant_id, product_sku, warehouse_code, _country, quantity, coverage_days, stock_status
FROM gold_inventory_health
WHERE _country = 'velmark'
