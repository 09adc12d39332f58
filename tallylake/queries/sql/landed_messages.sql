WITH fields AS (
    SELECT
        tenant_id, payload ->> 'MATNR' AS matnr, payload ->> 'LGORT' AS lgort,
        (payload -> 'LABST')::VARCHAR AS labst, (payload -> 'EINME')::VARCHAR AS einme,
        (payload -> 'LBKUM')::VARCHAR AS lbkum, payload ->> 'DLINL' AS dlinl,
        payload ->> '_source_system' AS _source_system, payload ->> '_tenant_id' AS _tenant_id,
        payload ->> '_region' AS _region, payload ->> '_country' AS _country,
        payload ->> '_extracted_at' AS _extracted_at, payload ->> '_batch_id' AS _batch_id,
        TIMESTAMP '2026-06-03' AS _landed_at, 'bronze_landing' AS _job_name,
        msg_partition AS _partition, msg_offset AS _offset, msg_time
    FROM decoded_messages
    WHERE topic = tenant_id || '.erp.inventory'
), typed AS (
    SELECT * REPLACE (int_text(labst) AS labst, int_text(einme) AS einme, int_text(lbkum) AS lbkum) FROM fields
)
SELECT
    *, matnr AS product_sku, lgort AS warehouse_code, labst AS quantity, einme AS reserved_qty,
    coalesce(lbkum, TRY_CAST(labst::BIGINT - einme AS INTEGER)) AS available_qty,
    time_text(dlinl) AS last_counted, time_text(_extracted_at) AS extracted_at
FROM typed
WHERE matnr IS NOT NULL AND lgort IS NOT NULL AND _region IS NOT NULL AND _country IS NOT NULL
