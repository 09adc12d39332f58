-- One row per message and mapped target. SQL cannot evaluate text, so the known transforms are spelled out.
SELECT
    topic, msg_partition, msg_offset, target_field,
    CASE coalesce(transform_expr, '')
        WHEN '' THEN payload ->> source_field
        WHEN 'lower(LAND1)' THEN lower(payload ->> 'LAND1')
        WHEN 'upper(trim(item))' THEN upper(trim(payload ->> 'item', ' '))
        WHEN 'cartons * carton_size + loose' THEN (
            (payload ->> 'cartons')::HUGEINT * (payload ->> 'carton_size')::HUGEINT + (payload ->> 'loose')::HUGEINT
        )::VARCHAR
    END AS sent
FROM decoded_messages JOIN mappings_in_force USING (tenant_id)
WHERE payload IS NOT NULL AND topic = concat_ws('.', tenant_id, source_system, lower(object_name))
