SELECT
    tenant_id, _country, time_bucket(INTERVAL 6 HOUR, extracted_at) AS window_start, count(*) AS messages,
    count(*) FILTER (quantity IS NULL) AS null_quantity, count(*) FILTER (quantity <= 0) AS empty_stock,
    count(*) FILTER (msg_time > extracted_at + INTERVAL 6 HOUR) AS late_messages
FROM landed_messages
WHERE extracted_at IS NOT NULL
GROUP BY ALL
