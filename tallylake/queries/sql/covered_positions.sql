-- Demand is the fraction units / days, and coverage is counted in whole tenths of a day.
WITH shared AS (
    SELECT p.*, predicted_demand, count(*) OVER (PARTITION BY p.tenant_id, p.product_sku, _region, _country) AS sharing
    FROM current_positions p
    LEFT JOIN silver_forecasts f
        ON f.tenant_id = p.tenant_id AND f.product_sku = p.product_sku AND region = _region AND country = _country
        AND forecast_period = '2026-06' AND predicted_demand >= 0
)
SELECT
    *, if(predicted_demand IS NULL, 'default', 'forecast') AS demand_source,
    coalesce(predicted_demand, greatest(quantity, 0))::HUGEINT AS units,
    if(predicted_demand IS NULL, 30, 30 * sharing)::HUGEINT AS days, units / days AS daily_demand,
    CASE WHEN quantity <= 0 THEN 0 WHEN units > 0 THEN (20 * days * quantity + units) // (2 * units) END AS tenths,
    tenths / 10 AS coverage_days,
    CASE
        WHEN quantity = 0 THEN 'OUT_OF_STOCK'
        WHEN tenths <= 70 THEN 'CRITICAL'
        WHEN tenths <= 140 THEN 'LOW'
        WHEN tenths IS NULL OR tenths >= 900 THEN 'OVERSTOCKED'
        ELSE 'HEALTHY'
    END AS stock_status,
    coalesce(tenths <= 70, false) AS risk_flag
FROM shared
