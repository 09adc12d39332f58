SELECT layer, tenant_id, claimed_tenant, count(*) AS record_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT 'bronze' AS layer, tenant_id, _tenant_id AS claimed_tenant, _landed_at AS seen FROM parsed_readings
    UNION ALL
    SELECT 'topic', tenant_id, payload ->> '_tenant_id', msg_time FROM decoded_messages WHERE payload IS NOT NULL
)
WHERE claimed_tenant IS DISTINCT FROM tenant_id
GROUP BY ALL
