"""Collision-free encoding of tenants, locations and dates as directory names and partition values."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, functions as F

LOCATION_PARTITIONS = ("region", "country")
DATE_PARTITIONS = ("year", "month", "day")

# Names that contain a path separator, or are empty, "." or "..".
PATH_TRAVERSAL_PATTERN = r"[/\\]|^\.{0,2}$"
# Glob and partition syntax, control characters, the escape character, and prefixes that Spark treats as hidden.
_SPECIAL_CHARS_PATTERN = r"[:*?\[\]{}=%~\x00-\x1f]|^[._]"
# Characters that Spark escapes as %XX in partition values.
_LOCATION_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
# Common file systems limit names to 255 bytes, which must include the "country=" prefix.
_MAX_NAME_BYTES = 247
# Locations are lower-cased and other names escape the tilde, so no unhashed name can start with this prefix.
_DIGEST_PREFIX = "~SHA256-"


def _hash_name(name: str) -> str:
    return _DIGEST_PREFIX + hashlib.sha256(name.encode()).hexdigest()


def leaves_folder(name: str | None) -> bool:
    return name is None or bool(re.search(PATH_TRAVERSAL_PATTERN, name))


def folder_name(name: str | None) -> str:
    """Encode a tenant, source or object name as a single non-hidden directory name. Reject path traversal."""
    if leaves_folder(name):
        raise ValueError(f"{name!r} cannot name a folder of the lake")
    escaped = re.sub(
        _SPECIAL_CHARS_PATTERN, lambda match: f"~{ord(match[0]):02X}", name
    )
    return escaped if len(escaped.encode()) <= _MAX_NAME_BYTES else _hash_name(name)


def location_partition_value(location_col: Column | str) -> Column:
    """Return the lower-cased location name, or its hash if it is too long for storage or contains a NUL."""
    name = F.lower(location_col)
    size = F.octet_length(name)
    escaped_size = size + 2 * F.regexp_count(name, F.lit(_LOCATION_ESCAPE_PATTERN))
    needs_hash = name.contains("\0") | (
        (3 * size > _MAX_NAME_BYTES) & (escaped_size > _MAX_NAME_BYTES)
    )
    return F.when(
        needs_hash, F.concat(F.lit(_DIGEST_PREFIX), F.sha2(name, 256))
    ).otherwise(name)


def _encode_location_for_glob(location: str) -> str:
    """Return the same value as :func:`location_partition_value`, escaped for use in a glob pattern."""
    name = location.lower()
    escaped = re.sub(
        _LOCATION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", name
    )
    return (
        _hash_name(name)
        if "\0" in name or len(escaped.encode()) > _MAX_NAME_BYTES
        else escaped.replace("}", r"\}")
    )


def location_partition_columns(
    partition_keys: Sequence[str] = LOCATION_PARTITIONS,
) -> dict[str, Column]:
    """Derive partition columns from the location columns (``_region``, ``_country``)."""
    return {key: location_partition_value(f"_{key}") for key in partition_keys}


def date_partition_columns(
    date_col: Column, partition_keys: Sequence[str] = DATE_PARTITIONS
) -> dict[str, Column]:
    """Derive zero-padded partition columns from a date."""
    parts = F.split(date_col.cast("string"), "-")
    return {key: parts[index] for index, key in enumerate(partition_keys)}


@dataclass(frozen=True)
class Scope:
    """A partition filter. Omitted or empty fields match everything; locations match case-insensitively."""

    region: str | None = None
    country: str | None = None
    year: int | str | None = None
    month: int | str | None = None
    day: int | str | None = None

    @classmethod
    def on(cls, day: date | None) -> "Scope":
        return cls(year=day.year, month=day.month, day=day.day) if day else cls()

    def values(self) -> dict[str, str]:
        """Return the fields that are set, with date parts zero-padded as in partition paths."""
        filters = {key: value for key, value in asdict(self).items() if value}
        return {
            key: f"{int(value):02}" if key in DATE_PARTITIONS else value
            for key, value in filters.items()
        }

    def pattern(self, partition_keys: Sequence[str]) -> str:
        """Build a glob pattern that matches only the partitions in this scope."""
        encoded_values = {
            key: _encode_location_for_glob(value)
            for key, value in self.values().items()
        }
        return "".join(
            f"/{key}={encoded_values.get(key, '*')}" for key in partition_keys
        )


FULL_SCOPE = Scope()
