SELECT
    * REPLACE (_landed_at AT TIME ZONE 'UTC' AS _landed_at),
    matnr AS product_sku, lgort AS warehouse_code, labst AS quantity, einme AS reserved_qty,
    coalesce(lbkum, TRY_CAST(labst::BIGINT - einme AS INTEGER)) AS available_qty,
    time_text(dlinl) AS last_counted, time_text(_extracted_at) AS extracted_at
FROM stock_readings
