-- payload is null unless the message holds a JSON object.
SELECT
    * REPLACE (msg_time AT TIME ZONE 'UTC' AS msg_time), split_part(topic, '.', 1) AS tenant_id,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS payload
FROM (SELECT *, TRY(decode(msg_value)) AS body FROM topic_messages)
