SELECT
    tenant_id, product_sku,
    CASE grouping(_region, _country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'global' END AS org_level,
    _region, _country, sum(quantity)::BIGINT AS total_quantity, sum(available_qty)::BIGINT AS total_available,
    sum(reserved_qty)::BIGINT AS total_reserved, avg(coverage_days) AS avg_coverage_days,
    min(coverage_days) AS min_coverage_days, max(coverage_days) AS max_coverage_days, count(*) AS warehouse_count,
    count(*) FILTER (stock_status = 'CRITICAL') AS critical_warehouses,
    count(*) FILTER (stock_status = 'OVERSTOCKED') AS overstocked_warehouses,
    CASE
        WHEN min(tenths) <= 70 THEN 'CRITICAL'
        WHEN min(tenths) <= 140 THEN 'LOW'
        WHEN count(tenths) = 0 OR sum(tenths) >= 900 * count(tenths) THEN 'OVERSTOCKED'
        ELSE 'HEALTHY'
    END AS region_stock_status
FROM covered_positions
GROUP BY tenant_id, product_sku, ROLLUP (_region, _country)
