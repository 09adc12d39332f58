WITH asked AS (
    SELECT
        question_id, tenant_id, scope_level,
        if(scope_level = 'warehouse', scope_value, lower(coalesce(scope_value, ''))) AS scope_key
    FROM questions JOIN request_authorization USING (question_id) JOIN question_routing USING (question_id)
    WHERE decision = 'allowed' AND section = 'stock_risk'
)
SELECT
    question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY coverage_days, quantity, product_sku, warehouse_code)::INTEGER
        AS row_rank,
    count(*) OVER (PARTITION BY question_id) AS candidates,
    tenant_id, product_sku, warehouse_code, _country, quantity, coverage_days, stock_status
FROM asked JOIN positions_by_scope USING (tenant_id, scope_level, scope_key)
WHERE risk_flag
QUALIFY row_rank <= 10
