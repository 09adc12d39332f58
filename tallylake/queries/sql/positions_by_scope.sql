SELECT
    *, unnest(['warehouse', 'country', 'region', 'global']) AS scope_level,
    unnest([warehouse_code, lower(_country), lower(_region), '']) AS scope_key
FROM forecast_coverage
