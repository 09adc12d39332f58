SELECT
    tenant_id, lgort AS warehouse_code, all_rows AS bronze_rows, all_rows - valid AS invalid_rows,
    valid - messages AS replayed_rows, messages - positions AS superseded_rows, positions AS silver_rows
FROM (
    SELECT
        tenant_id, lgort, count(*) AS all_rows, count(labst) AS valid,
        count(DISTINCT (matnr, _partition, _offset)) FILTER (labst IS NOT NULL) AS messages,
        count(DISTINCT matnr) FILTER (labst IS NOT NULL) AS positions
    FROM stock_readings
    GROUP BY ALL
)
