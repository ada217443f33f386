"""Small helpers for functions that accept a column or its name."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*values: ColumnOrName) -> Column:
    """True where none of the values is null. Unlike ``dropna``, this reaches a Parquet scan."""
    return reduce(operator.and_, (as_column(value).isNotNull() for value in values))


def all_positive(*values: ColumnOrName) -> Column:
    """True where every value is above 0."""
    return reduce(operator.and_, (as_column(value) > 0 for value in values))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression is otherwise copied to every place that mentions it, and one that is mentioned
    inside a lambda is computed again for every element.
    """
    return transform(array(value), lambda computed: body(computed))[0]
