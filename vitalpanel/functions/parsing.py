"""Parsing and validation of numbers stored as strings.

A *plain decimal* is an optional sign, digits, and an optional decimal point followed by more
digits; leading and trailing spaces are ignored. Spark's casts are more permissive (``1e3``,
``NaN``, ``12d``), so strings are validated with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from vitalpanel.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_PLAIN_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null or the empty string, and false otherwise, including for whitespace."""
    return as_column(text).isNull() | (as_column(text) == "")


def is_integer(text: ColumnOrName) -> Column:
    """Return true for a plain decimal without a decimal point; null for null input."""
    return as_column(text).rlike(_INTEGER_PATTERN)


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Return true for a plain decimal; null for null input."""
    return as_column(text).rlike(_PLAIN_DECIMAL_PATTERN)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double; null for any other string."""
    return when(is_plain_decimal(text), as_column(text).try_cast("double"))


def parse_count(column: str) -> Column:
    """Parse a plain decimal and truncate it to a bigint; null for other strings or on overflow."""
    return expr(parse_count_sql(column))


def parse_count_sql(column: str) -> str:
    """Return the Spark SQL expression for ``parse_count``."""
    integer_part = f"try_cast(substring_index(`{column}`, '.', 1) AS BIGINT)"
    return f"CASE WHEN `{column}` RLIKE r'{_PLAIN_DECIMAL_PATTERN}' THEN {integer_part} END"
