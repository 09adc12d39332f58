SELECT
    tenant_id, po_number, supplier_id, product_sku, quantity, expected_delivery, status, country,
    coalesce(plain_status IN ('open', 'confirmed'), false) AS is_open,
    min(extracted_at) OVER (PARTITION BY tenant_id, po_number) AS ordered_at,
    min(extracted_at) FILTER (plain_status = 'received') OVER (PARTITION BY tenant_id, po_number) AS received_at
FROM order_versions
QUALIFY row_number() OVER (PARTITION BY tenant_id, po_number ORDER BY extracted_at DESC NULLS LAST, record_id DESC) = 1
