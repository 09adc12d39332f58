SELECT
    tenant_id, supplier_id, count(*) AS order_count, count(received_at) AS received_orders,
    count(*) FILTER (received_at <= expected_delivery) AS on_time_orders,
    avg(epoch_us(received_at) - epoch_us(ordered_at)) / 86400e6 AS avg_lead_days,
    count(*) FILTER (is_overdue) AS overdue_orders,
    coalesce(sum(quantity) FILTER (is_overdue), 0)::BIGINT AS overdue_quantity
FROM (SELECT *, is_open AND expected_delivery < TIMESTAMP '2026-06-01' AS is_overdue FROM silver_purchase_orders)
GROUP BY ALL
