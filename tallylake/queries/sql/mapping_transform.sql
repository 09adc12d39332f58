WITH texts AS (
    SELECT
        tenant_id, msg_partition, msg_offset,
        max(sent) FILTER (target_field = 'product_sku') AS product_sku,
        max(sent) FILTER (target_field = 'warehouse_code') AS warehouse_code,
        max(sent) FILTER (target_field = 'quantity') AS quantity,
        max(sent) FILTER (target_field = 'reserved_qty') AS reserved_qty,
        max(sent) FILTER (target_field = 'available_qty') AS available_qty,
        max(sent) FILTER (target_field = 'last_counted') AS last_counted,
        max(payload ->> '_extracted_at') AS extracted_at
    FROM decoded_messages LEFT JOIN mapped_values USING (topic, msg_partition, msg_offset)
    WHERE payload IS NOT NULL AND topic = tenant_id || '.wms.inventory'
    GROUP BY ALL
)
SELECT * REPLACE (
    int_text(quantity) AS quantity, int_text(reserved_qty) AS reserved_qty, int_text(available_qty) AS available_qty,
    time_text(last_counted) AS last_counted, time_text(extracted_at) AS extracted_at
)
FROM texts
