SELECT
    topic, msg_partition, msg_offset, tenant_id, msg_time, msg_key, msg_value,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_payload'
        WHEN payload IS NULL THEN 'not_json_object'
        WHEN topic <> tenant_id || '.erp.inventory' THEN NULL
        WHEN (payload ->> 'MATNR') IS NULL OR (payload ->> 'LGORT') IS NULL THEN 'missing_key'
        WHEN (payload ->> '_region') IS NULL OR (payload ->> '_country') IS NULL THEN 'missing_place'
    END AS _reject_reason
FROM decoded_messages
