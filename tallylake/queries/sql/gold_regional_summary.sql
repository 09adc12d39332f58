SELECT
    tenant_id, _region, _country, product_sku, sum(quantity)::BIGINT AS total_quantity,
    sum(available_qty)::BIGINT AS total_available, sum(reserved_qty)::BIGINT AS total_reserved,
    avg(coverage_days) AS avg_coverage_days, min(coverage_days) AS min_coverage_days,
    max(coverage_days) AS max_coverage_days, count(*) AS warehouse_count,
    count(*) FILTER (stock_status = 'CRITICAL') AS critical_warehouses,
    count(*) FILTER (stock_status = 'OVERSTOCKED') AS overstocked_warehouses,
    if(min(coverage_days) <= 7, 'CRITICAL', 'HEALTHY') AS region_stock_status,
    TIMESTAMP '2026-06-01' AS _gold_processed_at, 'gold_aggregate' AS _gold_job
FROM gold_inventory_health
GROUP BY tenant_id, _region, _country, product_sku
