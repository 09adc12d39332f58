SELECT
    tenant_id, product_sku, warehouse_code, quantity, reserved_qty,
    coalesce(available_qty, TRY_CAST(quantity::BIGINT - reserved_qty AS INTEGER)) AS available_qty, last_counted,
    _source_system, _tenant_id, _region, _country, _extracted_at, _batch_id, _landed_at, _job_name,
    TIMESTAMP '2026-06-01' AS _silver_processed_at, 'silver_transform' AS _silver_job, 'inventory' AS _object_name
FROM mapped_readings
WHERE msg_time IS NULL AND product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, product_sku, warehouse_code
    ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC, _landed_at DESC
) = 1
