SELECT
    topic, msg_partition, msg_offset, tenant_id, object_name, extracted,
    list(typed ORDER BY field_name) FILTER (is_unique_key) AS key_values
FROM object_cells
GROUP BY topic, msg_partition, msg_offset, tenant_id, object_name, extracted
HAVING bool_or(is_unique_key) AND count(*) FILTER ((is_required OR is_unique_key) AND typed IS NULL) = 0
