"""Definitions of the standard business objects that the analytics depend on."""

import logging
from dataclasses import replace

from tallylake.sources.registry import Field, Mapping, ObjectDefinition

log = logging.getLogger(__name__)

ERP = "erp"
WMS = "wms"

# Composite key of a position: one product in one warehouse of one tenant.
POSITION_KEY = ("tenant_id", "product_sku", "warehouse_code")
# Composite key of a market: one product in one country of one tenant.
MARKET_KEY = ("tenant_id", "_region", "_country", "product_sku")


def _define_identity_mapped_object(name: str, *fields: Field) -> ObjectDefinition:
    """Define an object whose ERP source fields have the same names as its target fields."""
    return ObjectDefinition(
        name, fields, {ERP: tuple(Mapping(field.name, field.name) for field in fields)}
    )


INVENTORY = ObjectDefinition(
    "Inventory",
    (
        Field("product_sku", key=True),
        Field("warehouse_code", key=True),
        Field("quantity", "integer", required=True),
        Field("reserved_qty", "integer"),
        Field("available_qty", "integer"),
        Field("last_counted", "timestamp"),
    ),
    # ERP source-to-target mappings for the inventory fields.
    {
        ERP: (
            Mapping("MATNR", "product_sku"),
            Mapping("LGORT", "warehouse_code"),
            Mapping("LABST", "quantity"),
            Mapping("EINME", "reserved_qty"),
            Mapping("LBKUM", "available_qty"),
            Mapping("DLINL", "last_counted"),
        )
    },
)

WAREHOUSE = ObjectDefinition(
    "Warehouse",
    (
        Field("code", key=True),
        Field("warehouse_name", required=True),
        Field("country", required=True),
        Field("region", required=True),
        Field("warehouse_type", required=True),
        Field("capacity_m3", "float"),
    ),
    # ERP source-to-target mappings for the warehouse fields.
    {
        ERP: (
            Mapping("LGORT", "code"),
            Mapping("LGOBE", "warehouse_name"),
            Mapping("LAND1", "country", "lower(LAND1)"),
            Mapping("REGIO", "region"),
            Mapping("LGTYP", "warehouse_type"),
            Mapping("CAPAC", "capacity_m3"),
        )
    },
)

PRODUCT = _define_identity_mapped_object(
    "Product",
    Field("sku", key=True),
    Field("product_name", required=True),
    Field("category", required=True),
    Field("brand", required=True),
    Field("model_year", "integer"),
    Field("unit_cost", "float"),
)

SHIPMENT = _define_identity_mapped_object(
    "Shipment",
    Field("shipment_id", key=True),
    Field("origin_warehouse", required=True),
    Field("destination_warehouse", required=True),
    Field("product_sku", required=True),
    Field("quantity", "integer", required=True),
    Field("container_id"),
    Field("eta", "timestamp"),
    Field("status"),
)

PURCHASE_ORDER = _define_identity_mapped_object(
    "PurchaseOrder",
    Field("po_number", key=True),
    Field("supplier_id", required=True),
    Field("product_sku", required=True),
    Field("quantity", "integer", required=True),
    Field("expected_delivery", "timestamp"),
    Field("status"),
    Field("country", required=True),
)

FORECAST = _define_identity_mapped_object(
    "Forecast",
    Field("product_sku", key=True),
    Field("region", key=True),
    Field("country", key=True),
    Field("forecast_period", key=True),
    Field("predicted_demand", "integer", required=True),
    Field("confidence", "float"),
    Field("model_version"),
)


def build_inventory_definition(tenant_definition: ObjectDefinition) -> ObjectDefinition:
    """Build the Inventory definition used to derive Silver from a tenant's ingested ERP records.

    The tenant controls the column mappings, the defaults, and any custom fields and their types.
    The standard fields keep their types, key and required flags, because Gold depends on them.
    Transforms are dropped because they reference payloads, not ingested columns.
    """
    declared_fields = {field.name: field for field in tenant_definition.fields}
    erp_mappings = tenant_definition.mappings_by_target(ERP, ignore_case=True)
    standard_fields = []
    for field in INVENTORY.fields:
        tenant_field = declared_fields.pop(field.name, field)
        if tenant_field.data_type != field.data_type:
            log.warning(
                "Inventory.%s is declared as %s but stays %s",
                field.name,
                tenant_field.data_type,
                field.data_type,
            )
        standard_fields.append(replace(field, default=tenant_field.default))
    custom_fields = [
        replace(field, key=False, required=False)
        for field in declared_fields.values()
        if field.name in erp_mappings
    ]
    columns = ObjectDefinition(
        INVENTORY.name, (*standard_fields, *custom_fields)
    ).columns
    fields = tuple(
        replace(field, name=columns[field.name])
        for field in (*standard_fields, *custom_fields)
    )
    mappings = tuple(
        Mapping(mapping.source, columns.get(mapping.target, mapping.target))
        for mapping in erp_mappings.values()
    )
    return ObjectDefinition(INVENTORY.name, fields, {ERP: mappings})
