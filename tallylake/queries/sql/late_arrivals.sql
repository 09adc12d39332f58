WITH arrivals AS (
    SELECT tenant_id, matnr, lgort, extracted_at, min(_landed_at) AS arrived_at
    FROM parsed_readings
    WHERE extracted_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, epoch_us(max(extracted_at) OVER earlier) - epoch_us(extracted_at) AS behind
    FROM arrivals
    WINDOW earlier AS (
        PARTITION BY tenant_id, matnr, lgort ORDER BY epoch_us(arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    tenant_id, arrived_at::DATE AS landed_on, count(*) AS readings, count(*) FILTER (behind > 0) AS overtaken,
    max(behind) FILTER (behind > 0) / 3600e6 AS max_behind_hours
FROM compared
GROUP BY ALL
