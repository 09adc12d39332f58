WITH kept AS (
    SELECT topic, msg_partition, msg_offset FROM valid_objects
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, object_name, key_values
        ORDER BY time_text(extracted) DESC NULLS LAST, topic DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT * EXCLUDE (typed, is_required, is_unique_key, extracted)
FROM object_cells JOIN kept USING (topic, msg_partition, msg_offset)
