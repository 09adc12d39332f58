WITH printed AS (
    SELECT e.*, if(
        section = 'regional',
        concat_ws(
            ' | ', e.product_sku, e._country, e._region, total_quantity, round_even(avg_coverage_days, 1),
            min_coverage_days, critical_warehouses, overstocked_warehouses
        ),
        concat_ws(
            ' | ', e.product_sku, e.warehouse_code, e._country, e._region, e.quantity,
            coalesce(available_qty::VARCHAR, 'null'), e.coverage_days, e.stock_status
        )
    ) AS line
    FROM question_evidence e
    LEFT JOIN gold_regional_summary s
        ON s.tenant_id = e.tenant_id AND s.product_sku = e.product_sku
        AND s._region = e._region AND s._country = e._country
    LEFT JOIN gold_inventory_health h
        ON h.tenant_id = e.tenant_id AND h.product_sku = e.product_sku AND h.warehouse_code = e.warehouse_code
), parts AS (
    SELECT
        question_id, section, section_order, count(line) AS shown,
        concat('## ', section, ' (' || max(section_rows) || ' records)') AS heading,
        coalesce(
            if(
                section = 'regional',
                'product_sku | _country | _region | total_quantity | avg_coverage_days | min_coverage_days'
                    || ' | critical_warehouses | overstocked_warehouses',
                'product_sku | warehouse_code | _country | _region | quantity | available_qty'
                    || ' | coverage_days | stock_status'
            ) || chr(10) || string_agg(line, chr(10) ORDER BY row_rank),
            'No data available.'
        ) AS body
    FROM question_routing LEFT JOIN printed USING (question_id, section)
    GROUP BY question_id, section, section_order
)
SELECT
    question_id, tenant_id, string_agg(section, ',' ORDER BY section_order) AS data_used,
    string_agg(heading, chr(10) ORDER BY section_order) AS headings, sum(shown)::INTEGER AS rows_shown,
    string_agg(heading || chr(10) || body, chr(10) || chr(10) ORDER BY section_order) AS context
FROM questions JOIN parts USING (question_id)
GROUP BY ALL
