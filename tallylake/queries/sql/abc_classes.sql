WITH valued AS (
    SELECT h.tenant_id, product_sku, sum(quantity * round(unit_cost::DOUBLE * 100)::BIGINT) AS cents
    FROM current_positions h JOIN silver_products p ON p.tenant_id = h.tenant_id AND sku = product_sku
    GROUP BY ALL
)
SELECT
    tenant_id, product_sku, cents::BIGINT AS value_cents, row_number() OVER ranking AS value_rank,
    (sum(cents) OVER ranking)::BIGINT AS cumulative_cents,
    CASE
        WHEN 100 * (sum(cents) OVER ranking - cents) < 80 * sum(cents) OVER (PARTITION BY tenant_id) THEN 'A'
        WHEN 100 * (sum(cents) OVER ranking - cents) < 95 * sum(cents) OVER (PARTITION BY tenant_id) THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM valued
WHERE cents > 0
WINDOW ranking AS (PARTITION BY tenant_id ORDER BY cents DESC, product_sku)
