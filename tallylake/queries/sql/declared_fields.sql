SELECT * FROM object_fields
QUALIFY row_number() OVER (PARTITION BY tenant_id, object_name, field_name ORDER BY field_id DESC) = 1
