SELECT *, dense_rank() OVER (PARTITION BY tenant_id ORDER BY critical_positions DESC)::INTEGER AS country_rank
FROM (
    SELECT
        tenant_id, _country, count(*) AS positions,
        count(*) FILTER (stock_status IN ('CRITICAL', 'OUT_OF_STOCK')) AS critical_positions
    FROM forecast_coverage
    GROUP BY ALL
)
