SELECT * FROM (
    SELECT
        tenant_id, m._partition AS msg_partition, m._offset AS msg_offset, product_sku, warehouse_code, m.quantity,
        daily_demand, (20 * days * greatest(m.quantity, 0) + units) // (2 * units) / 10 AS coverage_days,
        if(m.quantity = 0, 'OUT_OF_STOCK', 'CRITICAL') AS stock_status
    FROM landed_messages m JOIN covered_positions USING (tenant_id, product_sku, warehouse_code)
    WHERE m.quantity IS NOT NULL AND demand_source = 'forecast' AND units > 0
)
WHERE coverage_days <= 7
