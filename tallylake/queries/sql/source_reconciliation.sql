WITH wms AS (
    SELECT * FROM mapping_transform
    WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_sku, warehouse_code
        ORDER BY extracted_at DESC NULLS LAST, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT
    tenant_id, product_sku, warehouse_code, erp.quantity AS erp_quantity, erp.extracted_at AS erp_at,
    wms.quantity AS wms_quantity, wms.extracted_at AS wms_at, wms.quantity::BIGINT - erp.quantity AS difference,
    CASE
        WHEN wms.quantity IS NULL THEN 'erp_only'
        WHEN erp.quantity IS NULL THEN 'wms_only'
        ELSE if(difference = 0, 'equal', 'different')
    END AS verdict
FROM stream_latest_positions erp FULL JOIN wms USING (tenant_id, product_sku, warehouse_code)
