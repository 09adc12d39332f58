WITH used(tenant_id, object_name, field_name, missing_value) AS (
    SELECT tenant_id, 'inventory', 'product_sku', product_sku FROM current_positions
    UNION ALL SELECT tenant_id, 'inventory', 'warehouse_code', warehouse_code FROM current_positions
    UNION ALL SELECT tenant_id, 'shipment', 'product_sku', product_sku FROM silver_shipments
    UNION ALL SELECT tenant_id, 'shipment', 'origin_warehouse', origin_warehouse FROM silver_shipments
    UNION ALL SELECT tenant_id, 'shipment', 'destination_warehouse', destination_warehouse FROM silver_shipments
    UNION ALL SELECT tenant_id, 'purchaseorder', 'product_sku', product_sku FROM silver_purchase_orders
    UNION ALL SELECT tenant_id, 'forecast', 'product_sku', product_sku FROM silver_forecasts
), known(tenant_id, is_product, code) AS (
    SELECT tenant_id, true, sku FROM silver_products UNION ALL SELECT tenant_id, false, code FROM silver_warehouses
)
SELECT used.*, count(*) AS record_count
FROM used ANTI JOIN known
    ON known.tenant_id = used.tenant_id AND is_product = (field_name = 'product_sku') AND code = missing_value
GROUP BY ALL
