WITH landings AS (
    SELECT *, 'first' AS kind FROM mapped_readings WHERE msg_time < TIMESTAMP '2026-06-02'
    UNION ALL
    SELECT *, 'second' AS kind FROM mapped_readings WHERE msg_time IS NOT NULL
), snapshots AS (
    SELECT * FROM landings
    WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, tenant_id, product_sku, warehouse_code
        ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC
    ) = 1
)
SELECT
    tenant_id, _region, _country, count(*) FILTER (kind = 'bronze') AS bronze_rows,
    count(*) FILTER (kind = 'first') AS silver_first, count(*) FILTER (kind = 'second') AS silver_second,
    count(*) FILTER (kind = 'second') AS gold_positions,
    coalesce(sum(quantity) FILTER (kind = 'second'), 0)::BIGINT AS gold_quantity
FROM (
    SELECT *, 'bronze' AS kind FROM landed_messages WHERE msg_time < TIMESTAMP '2026-06-02'
    UNION ALL BY NAME SELECT *, 'bronze' AS kind FROM landed_messages
    UNION ALL BY NAME SELECT * FROM snapshots
)
GROUP BY ALL
