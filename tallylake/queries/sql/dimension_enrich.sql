SELECT
    h.tenant_id, product_sku, warehouse_code, _country, quantity, stock_status,
    warehouse_name, warehouse_type, capacity_m3, product_name, category, brand, unit_cost
FROM gold_inventory_health h
LEFT JOIN silver_warehouses w ON w.tenant_id = h.tenant_id AND code = warehouse_code
LEFT JOIN silver_products p ON p.tenant_id = h.tenant_id AND sku = product_sku
