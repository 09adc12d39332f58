WITH issued AS (
    SELECT *, region AS _region, country AS _country, forecast_period AS period FROM forecast_versions
    WHERE forecast_period IN ('2026-03', '2026-04', '2026-05') AND strftime(extracted_at, '%Y-%m') < forecast_period
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_sku, region, country, forecast_period ORDER BY extracted_at DESC, record_id DESC
    ) = 1
)
SELECT
    tenant_id, forecast_period, model_version, count(*) AS forecasts, sum(predicted_demand)::BIGINT AS total_predicted,
    sum(used)::BIGINT AS total_actual, sum(abs(predicted_demand - used))::BIGINT AS total_abs_error,
    sum(abs(predicted_demand - used)) / nullif(sum(used), 0) AS relative_error
FROM issued JOIN monthly_usage USING (tenant_id, product_sku, _region, _country, period)
WHERE predicted_demand >= 0
GROUP BY ALL
