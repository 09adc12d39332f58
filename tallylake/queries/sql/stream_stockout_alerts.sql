WITH entries AS (
    SELECT * FROM landed_messages
    WHERE quantity IS NOT NULL AND extracted_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_sku, warehouse_code, extracted_at ORDER BY _partition DESC, _offset DESC
    ) = 1
)
SELECT
    tenant_id, product_sku, warehouse_code, extracted_at AS ran_out_at, quantity,
    lag(quantity) OVER series AS previous_quantity, lag(extracted_at) OVER series AS previous_at
FROM entries
WINDOW series AS (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY extracted_at)
QUALIFY quantity <= 0 AND previous_quantity > 0
