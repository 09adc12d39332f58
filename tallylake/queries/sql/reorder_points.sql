WITH weekly AS (
    SELECT tenant_id, product_sku, p._country, date_trunc('week', m.extracted_at) AS monday, sum(used) AS used
    FROM stock_movements m JOIN current_positions p USING (tenant_id, product_sku, warehouse_code)
    WHERE m.extracted_at < TIMESTAMP '2026-06-01'
    GROUP BY ALL
), calendar AS (
    SELECT * EXCLUDE (since), unnest(range(since, TIMESTAMP '2026-06-01', INTERVAL 7 DAY)) AS monday
    FROM (SELECT tenant_id, product_sku, _country, min(monday) AS since FROM weekly GROUP BY ALL)
), usage AS (
    SELECT
        tenant_id, product_sku, _country, count(*)::INTEGER AS weeks,
        avg(coalesce(used, 0)) AS mean_weekly, stddev_pop(coalesce(used, 0)) AS sd_weekly
    FROM calendar LEFT JOIN weekly USING (tenant_id, product_sku, _country, monday)
    GROUP BY ALL
), lead_times AS (
    SELECT *, (epoch_us(received_at) - epoch_us(ordered_at)) / 86400e6 AS took
    FROM silver_purchase_orders
    WHERE took > 0
), stock AS (
    SELECT tenant_id, product_sku, _country, sum(quantity)::BIGINT AS on_hand FROM current_positions GROUP BY ALL
), planned AS (
    SELECT
        *, coalesce(
            (
                SELECT avg(took) FROM lead_times l
                WHERE (l.tenant_id, l.product_sku, l.country) = (s.tenant_id, s.product_sku, s._country)
            ),
            (SELECT avg(took) FROM lead_times l WHERE l.tenant_id = s.tenant_id)
        ) AS lead_days
    FROM stock s
    JOIN usage USING (tenant_id, product_sku, _country)
)
SELECT
    *, 1.645 * sd_weekly * sqrt(lead_days / 7) AS safety_stock,
    mean_weekly * (lead_days / 7) + safety_stock AS reorder_point, on_hand < reorder_point AS needs_order
FROM planned
