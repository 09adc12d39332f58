SELECT
    tenant_id, product_sku, _region, sum(quantity)::BIGINT AS total_qty, avg(coverage_days) AS avg_coverage_days,
    count(*) AS warehouses,
    row_number() OVER (
        PARTITION BY tenant_id ORDER BY sum(tenths) / count(tenths) DESC NULLS LAST, product_sku, _region
    ) AS overstock_rank
FROM covered_positions
WHERE stock_status = 'OVERSTOCKED'
GROUP BY tenant_id, product_sku, _region
