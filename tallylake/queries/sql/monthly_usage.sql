SELECT
    tenant_id, product_sku, _region, _country, strftime(extracted_at, '%Y-%m') AS period, sum(used)::BIGINT AS used
FROM stock_movements
GROUP BY ALL
