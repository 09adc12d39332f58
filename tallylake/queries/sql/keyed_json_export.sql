SELECT
    tenant_id || '.erp.inventory' AS topic, matnr, lgort, matnr || '-' || lgort AS msg_key,
    json_object(
        'MATNR', matnr, 'LGORT', lgort, 'LABST', labst, 'EINME', einme, 'LBKUM', lbkum, 'DLINL', dlinl,
        '_source_system', _source_system, '_tenant_id', _tenant_id, '_region', _region, '_country', _country,
        '_extracted_at', _extracted_at, '_batch_id', _batch_id
    )::VARCHAR AS msg_value
FROM current_positions
