-- The history and the landed messages under the registry's mappings. Only the messages have a msg_time.
WITH sources AS (
    SELECT tenant_id, map(list(target_field), list(lower(source_field))) AS source_of
    FROM mappings_in_force
    WHERE object_name = 'Inventory' AND source_system = 'erp'
    GROUP BY ALL
), landed AS (
    SELECT *, MAP {
        'matnr': matnr, 'lgort': lgort, 'labst': labst::VARCHAR, 'einme': einme::VARCHAR,
        'lbkum': lbkum::VARCHAR, 'dlinl': dlinl
    } AS sent
    FROM (SELECT * FROM parsed_readings UNION ALL BY NAME SELECT * FROM landed_messages)
), texts AS (
    SELECT * REPLACE (
        sent[source_of['product_sku']] AS product_sku, sent[source_of['warehouse_code']] AS warehouse_code,
        sent[source_of['quantity']] AS quantity, sent[source_of['reserved_qty']] AS reserved_qty,
        sent[source_of['available_qty']] AS available_qty, sent[source_of['last_counted']] AS last_counted
    )
    FROM landed JOIN sources USING (tenant_id)
)
SELECT * EXCLUDE (sent, source_of) REPLACE (
    int_text(quantity) AS quantity, int_text(reserved_qty) AS reserved_qty,
    int_text(available_qty) AS available_qty, time_text(last_counted) AS last_counted
)
FROM texts
