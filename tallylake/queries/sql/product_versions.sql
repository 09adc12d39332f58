SELECT
    tenant_id, sku, product_name, category, brand, int_text(model_year) AS model_year,
    float_text(unit_cost) AS unit_cost, record_id, time_text(_extracted_at) AS extracted_at
FROM product_records
WHERE sku IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
