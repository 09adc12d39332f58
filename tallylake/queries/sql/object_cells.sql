-- One row per message and declared field of its object.
SELECT
    m.topic, m.msg_partition, m.msg_offset, field_name, tenant_id, object_name,
    CASE WHEN data_type NOT IN ('integer', 'float', 'timestamp', 'boolean') THEN sent END AS text_value,
    CASE WHEN data_type = 'integer' THEN int_text(sent) END AS int_value,
    CASE WHEN data_type = 'float' THEN float_text(sent) END AS float_value,
    CASE WHEN data_type = 'timestamp' THEN time_text(sent) END AS time_value,
    CASE WHEN data_type = 'boolean' AND lower(sent) IN ('true', 'false') THEN lower(sent) = 'true' END
        AS bool_value,
    coalesce(text_value, int_value::VARCHAR, float_value::VARCHAR, time_value::VARCHAR, bool_value::VARCHAR)
        AS typed,
    is_required, is_unique_key, payload ->> '_extracted_at' AS extracted
FROM decoded_messages m
JOIN declared_fields USING (tenant_id)
LEFT JOIN mapped_values v
    ON (v.topic, v.msg_partition, v.msg_offset, target_field) = (m.topic, m.msg_partition, m.msg_offset, field_name)
WHERE payload IS NOT NULL AND split_part(m.topic, '.', 3) = lower(object_name)
