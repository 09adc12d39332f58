"""Evaluate a mapping's SQL expression over JSON fields whose types may vary between messages.

SQL types are fixed per query, so the expression is bound in advance for each type signature it can distinguish,
and each row uses the first signature that matches its values. Spark's analyzer identifies field references and
validates the signatures. Compilation reads no data, and the plan size depends only on the expression.
"""

import logging
import re
import threading
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import combinations, islice
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession

from tallylake.functions.payloads import nested_text_sql, plain_text_sql

log = logging.getLogger(__name__)

_WHOLE = "bigint"
_FRACTIONAL = "double"
_TEXT = "string"
_BOOLEAN = "boolean"
_SCALAR = "{}"
_ARRAY = "array<{}>"
_MAP = "map<string,{}>"
# Types to try, in order, for an operand that the analyzer rejects.
_CANDIDATE_TYPES = [(_SCALAR, _WHOLE), (_SCALAR, _TEXT), (_SCALAR, _BOOLEAN)] + [
    (shape, kind)
    for shape in (_ARRAY, _MAP, _ARRAY.format(_MAP))
    for kind in (_WHOLE, _TEXT)
]
# Signatures grow combinatorially with interdependent operands. Cap the search so it fails instead of hanging.
_MAX_FAILED_ATTEMPTS = 10_000
# Number/string combinations beyond this limit are bound as all strings, which Spark casts implicitly as needed.
_MAX_TYPE_COMBINATIONS = 32

_NAME_PART_PATTERN = re.compile(r"`((?:[^`]|``)*)`|([^.\s`]+)")
_OPERAND_PATTERN = re.compile(r"\b_operand(\d+)\b")
# Spark would resolve `user` to the session user. String literals and other quoted identifiers are skipped.
_USER_FIELD_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|(?<![\w.])((?:user|`user`)(?:\.\w+)*)(?![\w(])|`[^`]*`""",
    re.IGNORECASE,
)

# Most probed signatures are expected to fail analysis, so suppress the error PySpark would log for each one.
_probe_state = threading.local()
PySparkLogger.getLogger("SQLQueryContextLogger").addFilter(
    lambda _: not getattr(_probe_state, "is_on", False)
)


class OperandType(NamedTuple):
    shape: str
    kind: str

    def __str__(self) -> str:
        return self.shape.format(self.kind)


TypeSignature = tuple[OperandType, ...]

# For each expected shape, an alternative type a message may contain and a regex for its first character.
_FALLBACK_TYPES = {
    _SCALAR: (OperandType(_SCALAR, _BOOLEAN), "[tf]"),
    _ARRAY: (OperandType(_MAP, _TEXT), "[{]"),
}


class Transform(NamedTuple):
    paths: tuple[tuple[str, ...], ...]
    """The case-sensitive field path of each operand, starting at a top-level field."""
    cases: str
    """SQL for the string result over ``_operands``, an array of operand strings that keep their opening quotes."""

    def sql(self, quoted_sql_by_field: dict[str, str]) -> str:
        """Build SQL for the string result from each top-level field's SQL. It yields null if the expression fails."""
        operands = ", ".join(
            nested_text_sql(quoted_sql_by_field[name], subpath)
            for name, *subpath in self.paths
        )
        return f"transform(array(array({operands})), _operands -> {self.cases})[0]"


@lru_cache(maxsize=10_000)
def compile_transform(spark: SparkSession, expression: str) -> Transform:
    """Compile a SQL expression into a transform that selects operand types per row.

    Integers are bound as bigint, or as double in rows where any numeric operand is not a 64-bit integer. Quoted
    numbers are treated as numeric where only a number is valid. Objects and arrays stay nested. An expression with
    no valid type signature yields null for every row. Raises ``ValueError`` if validity cannot be determined.
    """
    analysis = _ExpressionAnalysis(spark, expression)
    base = analysis.first_valid_typing()
    if base is not None:
        cases = " ".join(
            f"WHEN {guard} THEN {analysis.bound(signature)}"
            for guard, signature in analysis.cases(base)
        )
        transform = Transform(tuple(analysis.paths), f"CASE {cases} END")
        # Aggregates and subqueries pass analysis on their own, but are not valid as row-level expressions.
        row_sql = transform.sql({name: "_text" for name, *_ in transform.paths})
        if not _get_analysis_error(
            spark, f"SELECT _text, {row_sql} FROM (SELECT '' AS _text)"
        ):
            return transform
    log.warning(
        "The transform %r is not valid for operands of any type, and gives null",
        expression,
    )
    return Transform((), "CAST(NULL AS string)")


def _get_analysis_error(
    spark: SparkSession, query: str
) -> PySparkException | Py4JJavaError | None:
    """Return the query's analysis error, if any. Some functions raise an internal error on a wrong argument type."""
    _probe_state.is_on = True
    try:
        spark.sql(query)
    except (PySparkException, Py4JJavaError) as error:
        return error
    finally:
        _probe_state.is_on = False
    return None


def _with_kind(
    signature: TypeSignature, operands: Sequence[int] | set[int], kind: str
) -> TypeSignature:
    return tuple(
        dtype._replace(kind=kind) if i in operands else dtype
        for i, dtype in enumerate(signature)
    )


def _generate_candidate_signatures(
    signature: TypeSignature, operands: set[int]
) -> Iterator[TypeSignature]:
    """Yield signatures with each candidate type applied to one of ``operands`` at a time, then to all of them."""
    changes = [
        ({i}, candidate) for candidate in _CANDIDATE_TYPES for i in sorted(operands)
    ] + [(operands, candidate) for candidate in _CANDIDATE_TYPES]
    for indices, candidate in changes:
        yield tuple(
            OperandType(*candidate) if i in indices else dtype
            for i, dtype in enumerate(signature)
        )


def _build_no_match_sql(operands: Sequence[int] | set[int], pattern: str) -> str:
    return " AND ".join(
        [
            "true",
            *(f"(_operands[{i}] RLIKE r'{pattern}') IS NOT TRUE" for i in operands),
        ]
    )


class _ExpressionAnalysis:
    """Infers an expression's operand types, replacing each field with ``_operand<n>`` as it is discovered."""

    def __init__(self, spark: SparkSession, expression: str):
        self._spark = spark
        self.paths = []
        self._last_condition = ""
        self._sql = _USER_FIELD_PATTERN.sub(
            lambda match: self._operand(match[1]) if match[1] else match[0], expression
        )

    def first_valid_typing(self) -> TypeSignature | None:
        """Find a valid signature by resolving each analysis error with the fewest changes to the operands involved."""
        queue, seen, unresolved, attempts = deque([()]), set(), set(), 0
        while queue:
            error_operands = self._objection(signature := queue.popleft())
            signature = self._completed(signature)
            if error_operands is None:
                return signature
            if error_operands and error_operands.isdisjoint(unresolved):
                # The queued signatures differ only in other operands, so they would fail with the same error.
                queue, unresolved, attempts = deque(), set(), 0
            if (attempts := attempts + 1) > _MAX_FAILED_ATTEMPTS:
                raise ValueError(
                    f"Cannot settle the types of {[self.paths[i] for i in sorted(unresolved)]}"
                )
            if "->" in self._sql:
                # An error about a lambda variable does not name the collection it iterates over.
                error_operands |= {
                    i for i, dtype in enumerate(signature) if dtype.shape != _SCALAR
                }
            unresolved |= error_operands
            seen.add(signature)
            for candidate in _generate_candidate_signatures(signature, error_operands):
                if candidate not in seen:
                    seen.add(candidate)
                    queue.append(candidate)
        return None

    def cases(self, base: TypeSignature) -> Iterator[tuple[str, TypeSignature]]:
        """Yield valid signatures in priority order, each with a SQL predicate for the rows that match it."""
        base, groups = self._text_or_number(base)
        string_combinations = (
            set().union(*subset)
            for size in range(len(groups))
            for subset in combinations(groups, size)
        )
        polymorphic = set().union(*groups)
        for i, dtype in enumerate(base):
            if dtype.shape == _ARRAY or (dtype.shape == _SCALAR and i in polymorphic):
                fallback_type, prefix_pattern = _FALLBACK_TYPES[dtype.shape]
                if self._is_valid(
                    signature := (*base[:i], fallback_type, *base[i + 1 :])
                ):
                    yield f"_operands[{i}] RLIKE '^{prefix_pattern}'", signature
        for string_operands in [
            *islice(string_combinations, _MAX_TYPE_COMBINATIONS),
            polymorphic,
        ]:
            signature = _with_kind(base, string_operands, _TEXT)
            numeric_operands = [
                i
                for i, operand_type in enumerate(signature)
                if operand_type.kind == _WHOLE
            ]
            numeric_guard = _build_no_match_sql(
                polymorphic - string_operands, r'^["tf]|[:\[]\s*["tf]'
            )
            guards = {
                signature: f"{numeric_guard} AND {_build_no_match_sql(numeric_operands, r'[0-9][.eE]|[0-9]{19}')}"
            }
            guards.setdefault(
                _with_kind(signature, numeric_operands, _FRACTIONAL), numeric_guard
            )
            yield from (
                (guard, candidate)
                for candidate, guard in guards.items()
                if candidate == base or self._is_valid(candidate)
            )

    def bound(self, signature: TypeSignature) -> str:
        """Return the expression's SQL bound to a signature. ``try_to_binary`` turns any evaluation error into null."""

        def cast_operand(match: re.Match) -> str:
            text_sql = plain_text_sql(f"_operands[{match[1]}]")
            dtype = signature[int(match[1])]
            if dtype.shape == _SCALAR:
                return f"(CAST({text_sql} AS {dtype}))"
            return f"(TRY_CAST(from_json({text_sql}, '{dtype._replace(kind=_TEXT)}') AS {dtype}))"

        return f"CAST(try_to_binary(CAST(({_OPERAND_PATTERN.sub(cast_operand, self._sql)}\n) AS string), 'utf-8') AS string)"

    def _text_or_number(
        self, base: TypeSignature
    ) -> tuple[TypeSignature, list[set[int]]]:
        """Bind string-only operands as strings, and group those that must switch between string and number together.

        Binary, timestamp and boolean values are never implicitly cast to numbers, so they reveal where none is required.
        """
        groups: list[set[int]] = []
        arithmetic_operands: set[int] = set()
        for i, dtype in enumerate(base):
            if dtype.kind != _WHOLE or i in arithmetic_operands.union(*groups):
                continue
            group = {i}
            while (
                error_operands := self._objection(_with_kind(base, group, "binary"))
            ) and not error_operands <= group:
                group |= error_operands
            if error_operands is None and len(group) == 1 and dtype.shape == _SCALAR:
                base = _with_kind(base, group, _TEXT)
            elif error_operands is None:
                groups.append(group)
            elif (
                self._last_condition == "DATATYPE_MISMATCH.BINARY_OP_WRONG_TYPE"
                and len(error_operands) <= 2
            ):
                arithmetic_operands |= error_operands
            elif any(
                self._is_valid(_with_kind(base, [i], kind))
                for kind in ("timestamp", _BOOLEAN)
            ):
                groups.append({i})
        return base, groups

    def _completed(self, signature: TypeSignature) -> TypeSignature:
        return (
            *signature,
            *[OperandType(*_CANDIDATE_TYPES[0])] * (len(self.paths) - len(signature)),
        )

    def _operand(self, field: str) -> str:
        path = tuple(
            unquoted or quoted.replace("``", "`")
            for quoted, unquoted in _NAME_PART_PATTERN.findall(field)
        )
        if path not in self.paths:
            self.paths.append(path)
        return f"_operand{self.paths.index(path)}"

    def _is_valid(self, signature: TypeSignature) -> bool:
        return self._objection(signature) is None

    def _objection(self, signature: TypeSignature) -> set[int] | None:
        """Return the operands named in the analysis error, or None if valid. Unresolved columns become operands."""
        prefix = "SELECT CAST(("
        while True:
            columns = (
                f"CAST(NULL AS {dtype}) AS _operand{i}"
                for i, dtype in enumerate(self._completed(signature))
            )
            query = f"{prefix}{self._sql}\n) AS string) FROM (SELECT {', '.join(['0', *columns])})"
            error = _get_analysis_error(self._spark, query)
            self._last_condition = (
                isinstance(error, PySparkException) and error.getCondition() or ""
            )
            if error is None:
                return None
            if isinstance(error, Py4JJavaError):
                return set(
                    map(
                        int,
                        _OPERAND_PATTERN.findall(
                            error.java_exception.getMessage() or ""
                        ),
                    )
                )
            contexts = (
                error.getQueryContext()
                if self._last_condition.startswith("UNRESOLVED_COLUMN")
                else []
            )
            if not contexts:
                return set(
                    map(
                        int, _OPERAND_PATTERN.findall(str(error.getMessageParameters()))
                    )
                )
            start = contexts[0].startIndex() - len(prefix)
            stop = contexts[0].stopIndex() + 1 - len(prefix)
            self._sql = (
                self._sql[:start]
                + self._operand(self._sql[start:stop])
                + self._sql[stop:]
            )
