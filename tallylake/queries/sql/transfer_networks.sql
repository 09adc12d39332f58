WITH RECURSIVE links AS (
    SELECT * FROM shipping_lanes UNION SELECT tenant_id, destination, origin FROM shipping_lanes
), reach(tenant_id, warehouse_code, other) AS (
    SELECT * FROM links
    UNION
    SELECT r.tenant_id, warehouse_code, destination
    FROM reach r JOIN links l ON l.tenant_id = r.tenant_id AND origin = other
)
SELECT tenant_id, warehouse_code, min(other) AS network_id, count(*) AS network_size FROM reach GROUP BY ALL
