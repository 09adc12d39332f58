SELECT tenant_id, _partition, _offset, matnr, lgort, labst, _region, _country, _extracted_at
FROM landed_messages
WHERE tenant_id = 'tarnwick' AND lower(_region) = 'westreach' AND lower(_country) = 'velmark'
    AND msg_time::DATE = DATE '2026-06-02'
