SELECT * FROM gold_inventory_health WHERE stock_status IN ('CRITICAL', 'OUT_OF_STOCK', 'OVERSTOCKED')
