SELECT
    * REPLACE (time_text(expected_delivery) AS expected_delivery),
    time_text(_extracted_at) AS extracted_at, lower(trim(status, ' ')) AS plain_status
FROM purchase_order_records
WHERE po_number IS NOT NULL AND supplier_id IS NOT NULL AND product_sku IS NOT NULL
    AND quantity IS NOT NULL AND country IS NOT NULL
