SELECT
    tenant_id,
    row_number() OVER (PARTITION BY tenant_id ORDER BY min(tenths), sum(tenths) / count(tenths), product_sku)::INTEGER
        AS coverage_rank,
    product_sku, min(coverage_days) AS min_coverage_days, avg(coverage_days) AS avg_coverage_days, count(*) AS positions
FROM covered_positions
GROUP BY tenant_id, product_sku
HAVING count(tenths) > 0
QUALIFY coverage_rank <= 10
