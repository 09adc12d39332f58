SELECT
    tenant_id, _region, _country, product_sku, sum(quantity)::BIGINT AS total_quantity,
    sum(available_qty)::BIGINT AS total_available, sum(reserved_qty)::BIGINT AS total_reserved,
    avg(coverage_days) AS avg_coverage_days, min(coverage_days) AS min_coverage_days,
    max(coverage_days) AS max_coverage_days, count(*) AS warehouse_count,
    count(*) FILTER (quantity < 0) AS critical_warehouses, 0::BIGINT AS overstocked_warehouses,
    if(min(coverage_days) <= 7, 'CRITICAL', 'HEALTHY') AS region_stock_status
FROM (SELECT *, if(quantity > 0, 30, 0)::DOUBLE AS coverage_days FROM stream_latest_positions)
GROUP BY tenant_id, _region, _country, product_sku
