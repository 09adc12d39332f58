-- The figures of each scoped answer, without its prose.
WITH known AS (
    SELECT DISTINCT tenant_id, kind, lower(spelled) AS spelled FROM (
        SELECT tenant_id, unnest(['sku', 'category']) AS kind, unnest([sku, category]) AS spelled FROM silver_products
        UNION ALL SELECT tenant_id, 'warehouse', code FROM silver_warehouses
        UNION ALL SELECT tenant_id, unnest(['region', 'country']), unnest([region, country]) FROM org_units
    )
    WHERE spelled != ''
), asked AS (
    SELECT
        question_id, q.tenant_id,
        list(spelled) FILTER (kind = 'sku') AS skus, list(spelled) FILTER (kind = 'category') AS categories,
        list(spelled) FILTER (kind = 'warehouse') AS sites, list(spelled) FILTER (kind = 'region') AS regions,
        list(spelled) FILTER (kind = 'country') AS countries,
        question_id IN (SELECT question_id FROM question_routing WHERE section = 'overstocked') AS wants_highest
    FROM questions q
    LEFT JOIN known k ON k.tenant_id = q.tenant_id AND CASE WHEN contains(lower(question), spelled) THEN
        regexp_matches(lower(question), '(^|[^a-z0-9-])' || regexp_escape(spelled) || '($|[^a-z0-9-])') END
    GROUP BY question_id, q.tenant_id
), remaining AS (
    SELECT
        question_id, p.*,
        (coalesce(coverage_days, 'inf'::DOUBLE) * if(wants_highest, -1, 1), product_sku, warehouse_code) AS turn
    FROM asked a
    JOIN request_authorization r USING (question_id)
    JOIN positions_by_scope p
        ON p.tenant_id = a.tenant_id AND p.scope_level = r.scope_level
        AND scope_key = if(r.scope_level = 'warehouse', scope_value, lower(coalesce(scope_value, '')))
    LEFT JOIN silver_products c ON c.tenant_id = p.tenant_id AND sku = product_sku
    WHERE (skus IS NULL OR list_contains(skus, lower(product_sku)))
        AND (categories IS NULL OR list_contains(categories, lower(category)))
        AND (sites IS NULL OR list_contains(sites, lower(warehouse_code)))
        AND (regions IS NULL OR list_contains(regions, lower(_region)))
        AND (countries IS NULL OR list_contains(countries, lower(_country)))
)
SELECT
    question_id, decision, if(decision = 'allowed', count(quantity), NULL) AS positions,
    if(decision = 'allowed', coalesce(sum(quantity), 0), NULL)::BIGINT AS total_quantity,
    if(decision = 'allowed', count(*) FILTER (risk_flag), NULL) AS risk_positions,
    if(decision = 'allowed', count(*) FILTER (stock_status = 'OVERSTOCKED'), NULL) AS overstocked_positions,
    arg_min(product_sku, turn) AS lead_sku, arg_min(warehouse_code, turn) AS lead_warehouse
FROM request_authorization LEFT JOIN remaining USING (question_id)
GROUP BY question_id, decision
