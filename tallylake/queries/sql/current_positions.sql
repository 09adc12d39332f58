SELECT * FROM parsed_readings
WHERE quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, product_sku, warehouse_code
    ORDER BY extracted_at DESC NULLS LAST, _partition DESC, _offset DESC, _landed_at DESC
) = 1
