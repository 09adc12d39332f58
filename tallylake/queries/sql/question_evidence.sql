WITH asked_for(section, statuses) AS (
    VALUES
        ('stock_risk', ['CRITICAL', 'OUT_OF_STOCK', 'OVERSTOCKED']), ('overstocked', ['OVERSTOCKED']),
        ('inventory', NULL)
), contents AS (
    SELECT
        tenant_id, section, NOT bool_or(belongs) OVER (PARTITION BY tenant_id, section) AS is_fallback,
        product_sku, warehouse_code, _region, _country, quantity::BIGINT AS quantity, coverage_days, stock_status
    FROM (
        SELECT *, coalesce(list_contains(statuses, stock_status), true) AS belongs
        FROM gold_inventory_health CROSS JOIN asked_for
    )
    QUALIFY belongs OR is_fallback
    UNION ALL
    SELECT
        tenant_id, 'regional', false, product_sku, NULL, _region, _country,
        total_quantity, min_coverage_days, region_stock_status
    FROM gold_regional_summary
), heads AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, section) AS section_rows, row_number() OVER (
        PARTITION BY tenant_id, section ORDER BY coverage_days, quantity, product_sku, warehouse_code, _region, _country
    )::INTEGER AS row_rank
    FROM contents
    QUALIFY row_rank <= 10
)
SELECT
    question_id, section, row_rank, tenant_id, is_fallback, section_rows, product_sku, warehouse_code,
    _region, _country, quantity, coverage_days, stock_status
FROM questions JOIN question_routing USING (question_id) JOIN heads USING (tenant_id, section)
