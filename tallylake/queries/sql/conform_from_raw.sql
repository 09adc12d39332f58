WITH landed AS (
    SELECT v.*, if(msg_time < TIMESTAMP '2026-06-02', DATE '2026-06-02', DATE '2026-06-03') AS landed_on
    FROM valid_objects v JOIN decoded_messages USING (topic, msg_partition, msg_offset)
), first_day AS (
    SELECT tenant_id, object_name, key_values, (topic, msg_partition, msg_offset) AS message FROM landed
    WHERE landed_on = DATE '2026-06-02' AND split_part(topic, '.', 2) = 'erp'
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, object_name, key_values
        ORDER BY time_text(extracted) DESC NULLS LAST, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT
    c.*, landed_on,
    CASE
        WHEN message IS NULL THEN 'added'
        WHEN message = (topic, msg_partition, msg_offset) THEN 'unchanged'
        ELSE 'replaced'
    END AS change
FROM conform_objects c
JOIN landed USING (topic, msg_partition, msg_offset, tenant_id, object_name)
LEFT JOIN first_day USING (tenant_id, object_name, key_values)
