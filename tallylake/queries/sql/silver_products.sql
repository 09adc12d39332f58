SELECT * EXCLUDE (extracted_at) FROM product_versions
QUALIFY row_number() OVER (PARTITION BY tenant_id, sku ORDER BY extracted_at DESC NULLS LAST, record_id DESC) = 1
