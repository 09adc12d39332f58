SELECT DISTINCT tenant_id, origin_warehouse AS origin, destination_warehouse AS destination
FROM silver_shipments
WHERE origin_warehouse <> destination_warehouse AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
