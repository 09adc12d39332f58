SELECT
    tenant_id, product_sku, region, country, forecast_period, predicted_demand, confidence::FLOAT AS confidence,
    model_version, record_id, time_text(_extracted_at) AS extracted_at
FROM forecast_records
WHERE product_sku IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL
    AND forecast_period IS NOT NULL AND predicted_demand IS NOT NULL
