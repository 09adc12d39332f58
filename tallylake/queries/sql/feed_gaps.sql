WITH slots AS (
    SELECT DISTINCT tenant_id, warehouse_code, time_bucket(INTERVAL 6 HOUR, extracted_at) AS slot
    FROM parsed_readings
    WHERE extracted_at < TIMESTAMP '2026-06-01'
), gaps AS (
    SELECT
        tenant_id, warehouse_code, slot + INTERVAL 6 HOUR AS gap_start,
        lead(slot, 1, TIMESTAMP '2026-06-01') OVER (PARTITION BY tenant_id, warehouse_code ORDER BY slot) AS gap_end
    FROM slots
)
SELECT
    *, (date_diff('hour', gap_start, gap_end) // 6)::INTEGER AS missed_runs,
    gap_end = TIMESTAMP '2026-06-01' AS is_ongoing
FROM gaps
WHERE gap_end >= gap_start + INTERVAL 24 HOUR
