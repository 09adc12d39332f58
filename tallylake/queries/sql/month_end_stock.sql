WITH closings(closed_at) AS (
    SELECT * FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)
), states AS (
    SELECT
        tenant_id, product_sku, warehouse_code, closed_at,
        last(quantity ORDER BY extracted_at, _partition, _offset, _landed_at) FILTER (_landed_at < closed_at)
            AS known_quantity,
        last(quantity ORDER BY extracted_at, _partition, _offset, _landed_at) AS restated_quantity
    FROM parsed_readings JOIN closings ON extracted_at < closed_at
    WHERE quantity IS NOT NULL
    GROUP BY ALL
)
SELECT *, known_quantity IS DISTINCT FROM restated_quantity AS is_restated FROM states
