WITH balances AS (
    SELECT *, quantity - (30 * units + days - 1) // days AS surplus FROM covered_positions
), donors AS (
    SELECT *, sum(surplus) OVER (PARTITION BY tenant_id, product_sku, _region ORDER BY surplus DESC, warehouse_code)
        AS upto
    FROM balances
    WHERE stock_status = 'OVERSTOCKED' AND surplus > 0
), receivers AS (
    SELECT *, sum(-surplus) OVER (PARTITION BY tenant_id, product_sku, _region ORDER BY tenths, warehouse_code)
        AS upto
    FROM balances
    WHERE stock_status IN ('OUT_OF_STOCK', 'CRITICAL', 'LOW') AND surplus < 0
)
SELECT * FROM (
    SELECT
        tenant_id, product_sku, d.warehouse_code AS from_warehouse, r.warehouse_code AS to_warehouse, _region,
        (least(d.upto, r.upto) - greatest(d.upto - d.surplus, r.upto + r.surplus))::BIGINT AS quantity
    FROM donors d JOIN receivers r USING (tenant_id, product_sku, _region)
)
WHERE quantity > 0
