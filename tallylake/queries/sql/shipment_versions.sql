SELECT
    tenant_id, shipment_id, origin_warehouse, destination_warehouse, product_sku, quantity, container_id,
    time_text(eta) AS eta, status, coalesce(lower(trim(status, ' ')) IN ('planned', 'in_transit'), false) AS is_open,
    record_id, time_text(_extracted_at) AS extracted_at
FROM shipment_records
WHERE shipment_id IS NOT NULL AND origin_warehouse IS NOT NULL AND destination_warehouse IS NOT NULL
    AND product_sku IS NOT NULL AND quantity IS NOT NULL
