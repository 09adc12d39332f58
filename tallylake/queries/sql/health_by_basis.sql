SELECT *, 'default' AS basis FROM gold_inventory_health
UNION ALL BY NAME
SELECT *, 'forecast' AS basis FROM forecast_coverage
