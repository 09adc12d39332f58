WITH objects AS (
    SELECT topic, count(*) AS messages FROM decoded_messages WHERE payload IS NOT NULL GROUP BY ALL
), sent AS (
    SELECT topic, field_name, json_type(payload, '$."' || field_name || '"') AS kind
    FROM (SELECT topic, payload, unnest(list_distinct(json_keys(payload))) AS field_name FROM decoded_messages)
    UNION ALL
    SELECT concat_ws('.', tenant_id, source_system, lower(object_name)), source_field, NULL FROM source_mappings
)
SELECT
    topic, field_name,
    CASE
        WHEN count(kind) = 0 THEN 'absent'
        WHEN count(kind) < count(*) THEN 'mapped'
        ELSE if(starts_with(field_name, '_'), 'tag', 'unmapped')
    END AS state,
    count(*) FILTER (kind = 'VARCHAR') AS strings, count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(*) FILTER (kind = 'BOOLEAN') AS booleans, count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested,
    count(*) FILTER (kind = 'NULL') AS nulls, messages - count(kind) AS missing
FROM sent JOIN objects USING (topic)
GROUP BY topic, field_name, messages
