SELECT
    tenant_id, lgort AS code, lgobe AS warehouse_name, lower(land1) AS country, regio AS region,
    lgtyp AS warehouse_type, capac::FLOAT AS capacity_m3, record_id
FROM warehouse_records
WHERE lgort IS NOT NULL AND lgobe IS NOT NULL AND land1 IS NOT NULL AND regio IS NOT NULL AND lgtyp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, lgort ORDER BY time_text(_extracted_at) DESC NULLS LAST, record_id DESC
) = 1
