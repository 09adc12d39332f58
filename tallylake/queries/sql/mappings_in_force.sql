SELECT * FROM (
    SELECT * FROM source_mappings
    QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY tenant_id, object_name, source_system, source_field)
)
QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY tenant_id, object_name, source_system, target_field)
