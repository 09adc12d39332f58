SELECT tenant_id, basis, stock_status, count(*) AS positions FROM health_by_basis GROUP BY ALL
