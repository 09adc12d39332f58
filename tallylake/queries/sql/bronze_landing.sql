SELECT
    tenant_id, matnr, lgort, labst, einme, lbkum, dlinl, _source_system, _tenant_id, _region, _country,
    _extracted_at, _batch_id, _landed_at, _job_name, _partition, _offset
FROM landed_messages
