-- One row per user with a valid grant and level, with the decision on a request for that level.
WITH roles(user_role, usual, widest) AS (
    VALUES
        ('warehouse_manager', 1, 2), ('country_manager', 2, 2), ('regional_manager', 3, 3),
        ('supply_chain_manager', 3, 4), ('executive', 4, 4)
), levels AS (
    SELECT
        user_id, g.tenant_id, usual, widest, unnest([1, 2, 3, 4]) AS width,
        unnest(['warehouse', 'country', 'region', 'global']) AS level,
        unnest([warehouse_code, country, region, NULL]) AS place
    FROM user_grants g
    JOIN roles USING (user_role)
    JOIN org_units u ON u.tenant_id = g.tenant_id AND unit_id = org_unit_id AND is_active
)
SELECT
    user_id, tenant_id, level, place, width = usual AS is_default,
    CASE WHEN width > widest THEN 'too_wide' WHEN width < 4 AND place IS NULL THEN 'no_place' ELSE 'allowed' END
        AS outcome
FROM levels
