"""What each query must return, as plain DuckDB SQL over the input tables. The tests compare the two.

The statements favour obviousness over speed. One may select from another by its file name, and may
use ``time_text(x)``, ``int_text(x)`` and ``float_text(x)`` on a column. Times are UTC without a zone.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

_CONVERSIONS = {
    "time_text": r"""CASE
        WHEN regexp_full_match(trim(@, ' '), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
            THEN TRY_CAST(@ AS TIMESTAMP)
        WHEN regexp_full_match(
            trim(@, ' '), '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN TRY_CAST(trim(@, ' ') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END""",
    "int_text": r"CASE WHEN regexp_full_match(@, ' *[+-]?\d+ *') THEN TRY_CAST(@ AS INTEGER) END",
    "float_text": r"""CASE
        WHEN regexp_full_match(@, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *') THEN TRY_CAST(@ AS FLOAT)
    END""",
}


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """The named statement, with those that it builds on as common table expressions."""
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = (_SQL_DIR / f"{part}.sql").read_text(encoding="utf-8")
        for used in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if used not in parts and has_statement(used):
                include(used)
        parts[part] = text

    include(name)
    whole = (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
        + f"\nSELECT * FROM {name}"
    )
    calls = rf"\b({'|'.join(_CONVERSIONS)})\(([\w.]+)\)"
    return re.sub(
        calls,
        lambda call: "(" + _CONVERSIONS[call[1]].replace("@", call[2]) + ")",
        whole,
    )
