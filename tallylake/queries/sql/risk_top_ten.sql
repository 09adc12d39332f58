SELECT *, count(*) OVER (PARTITION BY tenant_id, report) AS report_rows
FROM (
    SELECT
        tenant_id, 'critical' AS report, urgency_rank::INTEGER AS row_rank, product_sku, warehouse_code AS place,
        quantity::BIGINT AS quantity, coverage_days
    FROM critical_positions
    WHERE basis = 'forecast'
    UNION ALL
    SELECT tenant_id, 'overstock', overstock_rank::INTEGER, product_sku, _region, total_qty, avg_coverage_days
    FROM overstock_report
)
QUALIFY row_rank <= 10
