WITH scopes AS (
    SELECT
        user_id, level AS scope_level, place AS scope_value,
        if(level = 'warehouse', place, lower(coalesce(place, ''))) AS scope_key
    FROM granted_scopes
    WHERE is_default AND outcome = 'allowed'
)
SELECT
    user_id, tenant_id, scope_level, scope_value, count(quantity) AS positions,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, count(*) FILTER (risk_flag) AS risk_positions,
    count(*) FILTER (stock_status = 'OVERSTOCKED') AS overstocked_positions
FROM user_grants
LEFT JOIN scopes USING (user_id)
LEFT JOIN positions_by_scope USING (tenant_id, scope_level, scope_key)
GROUP BY ALL
