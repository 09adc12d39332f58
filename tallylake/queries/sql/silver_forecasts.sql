SELECT * EXCLUDE (extracted_at) FROM forecast_versions
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, product_sku, region, country, forecast_period
    ORDER BY extracted_at DESC NULLS LAST, record_id DESC
) = 1
