WITH wanted AS (
    SELECT tenant_id, product_sku, country, sum(predicted_demand)::BIGINT AS demand
    FROM silver_forecasts
    WHERE forecast_period = '2026-06' AND predicted_demand >= 0
    GROUP BY ALL
), held AS (
    SELECT tenant_id, product_sku, _country AS country, sum(quantity) AS units FROM current_positions GROUP BY ALL
), ordered AS (
    SELECT tenant_id, product_sku, country, sum(quantity) AS units
    FROM silver_purchase_orders
    WHERE is_open AND quantity > 0
    GROUP BY ALL
), shipped AS (
    SELECT s.tenant_id, product_sku, country, sum(quantity) AS units
    FROM silver_shipments s JOIN silver_warehouses w ON w.tenant_id = s.tenant_id AND code = destination_warehouse
    WHERE is_open AND quantity > 0
    GROUP BY ALL
)
SELECT
    wanted.*, coalesce(held.units, 0)::BIGINT AS on_hand, coalesce(ordered.units, 0)::BIGINT AS on_order,
    coalesce(shipped.units, 0)::BIGINT AS in_transit, greatest(demand - on_hand - on_order - in_transit, 0) AS shortfall
FROM wanted
LEFT JOIN held USING (tenant_id, product_sku, country)
LEFT JOIN ordered USING (tenant_id, product_sku, country)
LEFT JOIN shipped USING (tenant_id, product_sku, country)
