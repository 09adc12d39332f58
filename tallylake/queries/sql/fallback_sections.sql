WITH sections(section, statuses) AS (
    VALUES ('stock_risk', ['CRITICAL', 'OUT_OF_STOCK', 'OVERSTOCKED']), ('overstocked', ['OVERSTOCKED'])
)
SELECT
    tenant_id, section, product_sku, warehouse_code, _country, quantity, coverage_days, stock_status,
    NOT bool_or(list_contains(statuses, stock_status)) OVER (PARTITION BY tenant_id, section) AS is_fallback
FROM forecast_coverage CROSS JOIN sections
QUALIFY is_fallback OR list_contains(statuses, stock_status)
