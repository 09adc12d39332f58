WITH RECURSIVE subtrees(tenant_id, top, member) AS (
    SELECT tenant_id, unit_id, unit_id FROM org_units
    UNION
    SELECT s.tenant_id, top, unit_id
    FROM subtrees s JOIN org_units u ON u.tenant_id = s.tenant_id AND parent_id = member
), attached AS (
    SELECT quantity, coalesce(
        (
            SELECT min(unit_id) FROM org_units u
            WHERE u.tenant_id = p.tenant_id AND unit_level = 'warehouse' AND u.warehouse_code = p.warehouse_code
        ), (
            SELECT min(unit_id) FROM org_units u
            WHERE u.tenant_id = p.tenant_id AND unit_level = 'country' AND lower(country) = lower(_country)
        )
    ) AS member
    FROM current_positions p
)
SELECT
    unit_id, u.tenant_id, unit_level, count(DISTINCT member) AS subtree_units, count(quantity) AS positions,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, count(*) FILTER (quantity = 0) AS out_of_stock
FROM org_units u JOIN subtrees ON top = unit_id LEFT JOIN attached USING (member)
GROUP BY ALL
