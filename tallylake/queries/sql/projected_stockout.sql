WITH calendar AS (
    SELECT k, DATE '2026-05-31' + k::INTEGER AS on_date FROM generate_series(1, 30) AS t(k)
), balances AS (
    SELECT
        c.tenant_id, c.product_sku, warehouse_code, c.quantity, units, days, k, on_date,
        coalesce(sum(s.quantity) FILTER (eta::DATE <= on_date), 0) AS arrived
    FROM covered_positions c
    CROSS JOIN calendar
    LEFT JOIN silver_shipments s
        ON s.tenant_id = c.tenant_id AND s.product_sku = c.product_sku AND destination_warehouse = warehouse_code
        AND is_open AND s.quantity > 0
    WHERE demand_source = 'forecast'
    GROUP BY ALL
)
SELECT
    tenant_id, product_sku, warehouse_code, quantity, max(arrived)::BIGINT AS inbound_quantity,
    min(on_date) FILTER ((quantity + arrived) * days < k * units) AS stockout_date,
    min(on_date) FILTER (quantity * days < k * units) AS unaided_stockout_date
FROM balances
GROUP BY ALL
