WITH rebuilt AS (
    SELECT * FROM mapped_readings
    WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_sku, warehouse_code
        ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC, _landed_at DESC
    ) = 1
)
SELECT
    tenant_id, count(*) FILTER (kind = 'sent') AS messages_read, count(*) FILTER (kind = 'landed') AS messages_landed,
    count(*) FILTER (kind IN ('history', 'landed')) AS bronze_rows,
    count(quantity) AS silver_rows, count(quantity) AS health_rows,
    count(DISTINCT (_region, _country, product_sku)) FILTER (kind = 'position') AS summary_rows,
    count(*) FILTER (quantity <= 0) AS risk_rows, count(*) FILTER (quantity <= 0) AS critical_positions,
    0::BIGINT AS overstock_groups, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM (
    SELECT tenant_id, 'sent' AS kind FROM decoded_messages WHERE topic = tenant_id || '.erp.inventory'
    UNION ALL BY NAME SELECT tenant_id, 'landed' AS kind FROM landed_messages
    UNION ALL BY NAME SELECT tenant_id, 'history' AS kind FROM stock_readings
    UNION ALL BY NAME SELECT *, 'position' AS kind FROM rebuilt
)
GROUP BY tenant_id
