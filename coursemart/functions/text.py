"""Parsing and validation of the raw layer's string columns.

Each function returns a SQL expression, so that transformations and declarative quality rules share the same
parsing logic. None of the expressions raises on malformed input.
"""

from __future__ import annotations

from collections.abc import Iterable

from coursemart.schemas import ACCEPTED_VALUES

# Sentinel that the source systems use for missing values.
MISSING_VALUE_MARKER = "?"

_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"
)


def quoted(text: str) -> str:
    """Quote `text` as a SQL string literal. Dollar signs are escaped to prevent Spark's `${...}` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _as_integer(text: str, sql_type: str) -> str:
    # A plain cast is slow to reject '?' and words, which sort after the digits, and it treats control characters
    # as padding. The regex rejects those, but nearly every value starts and ends like a number and can skip it.
    is_unpadded = (
        f"{text} >= '+' AND substring(binary({text}), -1) BETWEEN X'30' AND X'39'"
    )
    looks_like_integer = (
        f"{text} < ':' AND ({is_unpadded} OR {text} RLIKE r'{_INTEGER_PATTERN}')"
    )
    return f"CASE WHEN {looks_like_integer} THEN try_cast({text} AS {sql_type}) END"


def as_int(text: str) -> str:
    """Parse digits with an optional sign and surrounding whitespace as a 32-bit integer; null if invalid."""
    return _as_integer(text, "INT")


def as_bigint(text: str) -> str:
    """Parse like `as_int`, but as a 64-bit integer, which ids and click counts need."""
    return _as_integer(text, "BIGINT")


def as_decimal(text: str) -> str:
    """Parse a finite number with an optional decimal point and exponent as a double; null if invalid."""
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < double('Infinity') THEN {cast_expr} END"


def is_marked_missing(text: str) -> str:
    """Check whether the text exactly equals the missing-value marker. Never evaluates to null."""
    return f"({text} <=> {quoted(MISSING_VALUE_MARKER)})"


def is_placeholder(text: str) -> str:
    """Check whether the trimmed text is empty or the missing-value marker. Propagates nulls."""
    return f"(trim({text}) IN ('', {quoted(MISSING_VALUE_MARKER)}))"


def is_missing(text: str) -> str:
    """Check whether the text is null or a placeholder."""
    return f"({text} IS NULL OR {is_placeholder(text)})"


def is_malformed_int(text: str) -> str:
    """Check whether a value is present but can't be parsed as a 32-bit integer."""
    return f"({as_int(text)} IS NULL AND NOT {is_missing(text)})"


def accepted_values_sql(column: str, *extra_values: str) -> str:
    """Build a SQL `IN` list from a categorical column's accepted values and any `extra_values`."""
    return "(" + ", ".join(map(quoted, (*ACCEPTED_VALUES[column], *extra_values))) + ")"


def is_invalid_category(column: str, *extra_values: str) -> str:
    """Check whether a value is in neither the column's accepted values nor `extra_values`. Propagates nulls."""
    return f"({column} NOT IN {accepted_values_sql(column, *extra_values)})"


def is_not_positive(number: str) -> str:
    """Check whether the number is null or <= 0. A plain comparison would let unparseable values pass as null."""
    return f"(({number} > 0) IS NOT TRUE)"


def is_not_between(number: str, low: float, high: float) -> str:
    """Check whether the number is null or outside the range [`low`, `high`]."""
    return f"(({number} BETWEEN {low} AND {high}) IS NOT TRUE)"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with `OR`."""
    return "(" + " OR ".join(conditions) + ")"


def any_null(columns: Iterable[str]) -> str:
    """Check whether any of the columns is null."""
    return any_of(f"{column} IS NULL" for column in columns)


def pack_columns(columns: Iterable[str]) -> str:
    """Pack string columns into one collision-free binary key that is much cheaper to group by.

    Nulls compare equal. The null marker and separator bytes never occur in UTF-8.
    """
    return (
        "concat("
        + ", X'FF', ".join(f"coalesce(binary({column}), X'FE')" for column in columns)
        + ")"
    )
