SELECT * EXCLUDE (extracted_at) FROM shipment_versions
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, shipment_id ORDER BY extracted_at DESC NULLS LAST, record_id DESC
) = 1
