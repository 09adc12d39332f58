WITH landed AS (
    SELECT tenant_id, _partition AS msg_partition, max(_offset) AS landed_offset, max(_landed_at) AS last_landed_at
    FROM parsed_readings
    GROUP BY ALL
), sent AS (
    SELECT *, landed_offset IS NULL OR msg_offset > landed_offset AS waits
    FROM (FROM decoded_messages WHERE topic = tenant_id || '.erp.inventory')
    FULL JOIN landed USING (tenant_id, msg_partition)
)
SELECT
    tenant_id, msg_partition, landed_offset, last_landed_at, max(msg_offset) AS latest_offset,
    count(*) FILTER (waits) AS waiting_messages,
    coalesce(sum(octet_length(msg_value)) FILTER (waits), 0)::BIGINT AS waiting_bytes,
    min(msg_time) FILTER (waits) AS waiting_since
FROM sent
GROUP BY ALL
