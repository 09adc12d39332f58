"""Registry of tenant-defined business objects and their field mappings for each source system."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row

from tallylake.session import collect_at_most

# The registry is configuration and is collected to the driver; a larger table indicates an error.
MAX_REGISTRY_ROWS = 1_000_000

# Metadata columns that jobs add alongside an object's fields.
_RESERVED_COLUMNS = (
    "tenant_id",
    "extracted_at",
    "_extracted_time",
    "_topic",
    "_partition",
    "_offset",
    "_landed_on",
)


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str = "string"
    required: bool = False
    key: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Mapping:
    """Populates ``target`` from the ``source`` field, or from ``transform``, a trusted SQL expression."""

    source: str
    target: str
    transform: str | None = None


@dataclass(frozen=True)
class ObjectDefinition:
    """An object's fields, and its mappings per source system in registration order."""

    name: str
    fields: tuple[Field, ...] = ()
    mappings: dict[str, tuple[Mapping, ...]] = field(default_factory=dict)

    @property
    def field_names(self) -> list[str]:
        return [field_def.name for field_def in self.fields]

    @property
    def columns(self) -> dict[str, str]:
        """The column name for each field. Case-insensitive collisions are suffixed with the field's position."""
        columns, used_names = {}, set(_RESERVED_COLUMNS)
        for position, name in enumerate(self.field_names, 1):
            columns[name] = f"{name}~{position}" if name.lower() in used_names else name
            used_names.add(columns[name].lower())
        return columns

    @property
    def keys(self) -> list[str]:
        return [field_def.name for field_def in self.fields if field_def.key]

    @property
    def mandatory(self) -> list[str]:
        """The names of the key and required fields, which every valid record must have."""
        return [
            field_def.name
            for field_def in self.fields
            if field_def.key or field_def.required
        ]

    def mappings_by_target(
        self, source_system: str, ignore_case: bool = False
    ) -> dict[str, Mapping]:
        """Return the effective mappings, keeping the latest per source field and then the latest per target."""
        by_source: dict[str, Mapping] = {}
        for mapping in self.mappings.get(source_system, ()):
            source = mapping.source.lower() if ignore_case else mapping.source
            by_source.pop(source, None)
            by_source[source] = mapping
        return {mapping.target: mapping for mapping in by_source.values()}

    def with_field(self, name: str, **changes) -> "ObjectDefinition":
        """Return a copy of this definition with ``changes`` applied to the named field."""
        if name not in self.field_names:
            raise KeyError(f"{self.name} has no field {name!r}")
        fields = tuple(
            replace(field_def, **changes) if field_def.name == name else field_def
            for field_def in self.fields
        )
        return replace(self, fields=fields)

    def without_mappings_to(self, target: str) -> "ObjectDefinition":
        remaining_mappings = {
            source: tuple(
                mapping
                for mapping in self.mappings_by_target(source).values()
                if mapping.target != target
            )
            for source in self.mappings
        }
        return replace(self, mappings=remaining_mappings)


@dataclass(frozen=True)
class Registry:
    """Object definitions for all tenants, keyed by tenant and lower-cased object name."""

    definitions: dict[tuple[str, str], ObjectDefinition]

    @classmethod
    def load(cls, object_fields: DataFrame, source_mappings: DataFrame) -> "Registry":
        """Load the two registry tables. If a field is declared more than once, the last declaration is used."""
        fields = _group_by_object(_collect_sorted(object_fields, "field_id"))
        mappings = _group_by_object(_collect_sorted(source_mappings, "mapping_id"))
        return cls(
            {
                key: _build_definition(fields[key], mappings[key])
                for key in sorted({*fields, *mappings})
            }
        )

    @property
    def tenants(self) -> list[str]:
        return sorted({tenant for tenant, _ in self.definitions})

    def definition(self, tenant: str, object_name: str) -> ObjectDefinition:
        """Return the tenant's definition of the object, or an empty definition if none is registered."""
        return self.definitions.get(
            (tenant, object_name.lower()), ObjectDefinition(object_name)
        )

    def objects(self, tenant: str) -> list[ObjectDefinition]:
        return [
            definition
            for (tenant_id, _), definition in self.definitions.items()
            if tenant_id == tenant
        ]


def group_tenants_by_definition(
    definitions_by_tenant: dict[str, ObjectDefinition],
) -> list[tuple[ObjectDefinition, list[str]]]:
    """Group tenants with identical definitions, so a multi-tenant query plan includes each definition only once."""
    groups: dict[str, tuple[ObjectDefinition, list[str]]] = {}
    for tenant, definition in definitions_by_tenant.items():
        groups.setdefault(repr(definition), (definition, []))[1].append(tenant)
    return list(groups.values())


def _collect_sorted(df: DataFrame, sort_col: str) -> list[Row]:
    return sorted(
        collect_at_most(df, MAX_REGISTRY_ROWS, "registry rows"),
        key=lambda row: row[sort_col],
    )


def _group_by_object(rows: Iterable[Row]) -> dict[tuple[str, str], list[Row]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.tenant_id, row.object_name.lower()].append(row)
    return grouped


def _build_definition(
    field_rows: list[Row], mapping_rows: list[Row]
) -> ObjectDefinition:
    fields = {
        row.field_name: Field(
            row.field_name,
            row.data_type,
            bool(row.is_required),
            bool(row.is_unique_key),
            row.default_value,
        )
        for row in field_rows
    }
    mappings: dict[str, tuple[Mapping, ...]] = defaultdict(tuple)
    for row in mapping_rows:
        mappings[row.source_system] += (
            Mapping(row.source_field, row.target_field, row.transform_expr),
        )
    return ObjectDefinition(
        (field_rows or mapping_rows)[-1].object_name,
        tuple(fields.values()),
        dict(mappings),
    )
