WITH RECURSIVE paths(tenant_id, donor, target, hops) USING KEY (tenant_id, donor, target) AS (
    SELECT *, 1 FROM shipping_lanes
    UNION ALL
    SELECT DISTINCT p.tenant_id, p.donor, destination, p.hops + 1
    FROM paths p JOIN shipping_lanes l ON l.tenant_id = p.tenant_id AND origin = p.target
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.paths known
        WHERE known.tenant_id = p.tenant_id AND known.donor = p.donor AND known.target = destination
    )
), candidates AS (
    SELECT
        p.tenant_id, product_sku, target AS warehouse_code, donor AS donor_warehouse, hops, quantity AS donor_quantity
    FROM paths p JOIN forecast_coverage c ON c.tenant_id = p.tenant_id AND c.warehouse_code = donor
    WHERE stock_status = 'OVERSTOCKED'
)
SELECT tenant_id, product_sku, warehouse_code, donor_warehouse, hops, donor_quantity
FROM forecast_coverage LEFT JOIN candidates USING (tenant_id, product_sku, warehouse_code)
WHERE risk_flag
QUALIFY row_number() OVER (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY hops, donor_warehouse) = 1
