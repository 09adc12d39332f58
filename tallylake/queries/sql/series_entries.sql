SELECT * FROM parsed_readings
WHERE quantity IS NOT NULL AND extracted_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, product_sku, warehouse_code, extracted_at
    ORDER BY _partition DESC, _offset DESC, _landed_at DESC
) = 1
