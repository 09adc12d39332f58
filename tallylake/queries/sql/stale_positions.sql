SELECT * FROM (
    SELECT tenant_id, product_sku, warehouse_code, quantity, extracted_at, last_counted, CASE
        WHEN extracted_at IS NULL OR extracted_at < TIMESTAMP '2026-05-02' THEN 'not_reported'
        WHEN last_counted IS NULL OR last_counted < TIMESTAMP '2026-05-02' THEN 'not_counted'
    END AS reason
    FROM current_positions
)
WHERE reason IS NOT NULL
