WITH first_promises AS (
    SELECT tenant_id, shipment_id, eta AS first_eta FROM shipment_versions
    WHERE eta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_id, shipment_id ORDER BY extracted_at NULLS FIRST, record_id) = 1
), at_risk AS (
    SELECT tenant_id, product_sku, warehouse_code AS destination_warehouse, risk_flag FROM forecast_coverage
)
SELECT
    tenant_id, container_id, count(*) AS shipments, sum(quantity)::BIGINT AS total_quantity,
    count(*) FILTER (eta < TIMESTAMP '2026-06-01') AS overdue_shipments,
    max(epoch_us(eta) - epoch_us(first_eta)) / 3600e6 AS max_slip_hours,
    count(DISTINCT (product_sku, destination_warehouse)) FILTER (risk_flag) AS risk_positions
FROM silver_shipments
LEFT JOIN first_promises USING (tenant_id, shipment_id)
LEFT JOIN at_risk USING (tenant_id, product_sku, destination_warehouse)
WHERE is_open AND container_id IS NOT NULL
GROUP BY ALL
