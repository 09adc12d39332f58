WITH scoped AS (
    SELECT
        *, quantity - (30 * units + days - 1) // days AS surplus,
        stock_status IN ('CRITICAL', 'OUT_OF_STOCK') AS is_critical,
        unnest([
            [tenant_id, 'global', NULL], [tenant_id, 'region', lower(_region)], [tenant_id, 'country', lower(_country)]
        ]) AS area
    FROM covered_positions
), donors AS (
    SELECT *, sum(surplus) OVER (PARTITION BY area, product_sku, _region ORDER BY surplus DESC, warehouse_code) AS upto
    FROM scoped
    WHERE stock_status = 'OVERSTOCKED' AND surplus > 0
), receivers AS (
    SELECT *, sum(-surplus) OVER (PARTITION BY area, product_sku, _region ORDER BY tenths, warehouse_code) AS upto
    FROM scoped
    WHERE stock_status IN ('OUT_OF_STOCK', 'CRITICAL', 'LOW') AND surplus < 0
), answers(area, question, subject, place, to_place, amount, coverage_days, row_rank) AS (
    SELECT
        area, 'at_risk', product_sku, warehouse_code, NULL, quantity, coverage_days,
        row_number() OVER (PARTITION BY area ORDER BY tenths, product_sku, warehouse_code)
    FROM scoped WHERE is_critical
    UNION ALL
    SELECT
        area, 'overstocked', product_sku, _region, NULL, sum(quantity), avg(coverage_days),
        row_number() OVER (PARTITION BY area ORDER BY sum(tenths) / count(tenths) DESC NULLS LAST, product_sku, _region)
    FROM scoped WHERE stock_status = 'OVERSTOCKED' GROUP BY area, product_sku, _region
    UNION ALL
    SELECT
        area, 'lowest_coverage', product_sku, NULL, NULL, count(*), min(coverage_days),
        row_number() OVER (PARTITION BY area ORDER BY min(tenths), sum(tenths) / count(tenths), product_sku) AS turn
    FROM scoped GROUP BY area, product_sku HAVING count(tenths) > 0 QUALIFY turn <= 10
    UNION ALL
    SELECT
        area, 'transfers', product_sku, d.warehouse_code, r.warehouse_code,
        least(d.upto, r.upto) - greatest(d.upto - d.surplus, r.upto + r.surplus) AS moved, NULL, NULL
    FROM donors d JOIN receivers r USING (area, product_sku, _region) WHERE moved > 0
    UNION ALL
    SELECT area, 'health', stock_status, NULL, NULL, count(*), NULL, NULL FROM scoped GROUP BY area, stock_status
    UNION ALL
    SELECT
        area, 'worst_country', NULL, _country, NULL, count(*) FILTER (is_critical) AS critical, NULL,
        dense_rank() OVER (PARTITION BY area ORDER BY critical DESC)
    FROM scoped GROUP BY area, _country
)
SELECT
    area[1] AS tenant_id, area[2] AS scope_level, area[3] AS scope_value,
    * EXCLUDE (area) REPLACE (amount::BIGINT AS amount)
FROM answers
