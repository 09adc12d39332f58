SELECT
    tenant_id, _landed_at::DATE AS landed_on, count(*) AS row_count, count(*) FILTER (labst IS NULL) AS null_quantity,
    count(*) FILTER (labst < 0) AS negative_quantity, count(*) FILTER (einme > labst) AS over_reserved,
    count(*) FILTER (labst IS NOT NULL AND einme IS NOT NULL AND lbkum <> greatest(0, labst::BIGINT - einme))
        AS available_mismatch,
    count(dlinl) - count(last_counted) AS bad_counted, count(*) - count(extracted_at) AS no_extraction_time
FROM parsed_readings
GROUP BY ALL
