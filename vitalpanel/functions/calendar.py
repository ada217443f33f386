"""Calendar truncation of dates and ``timestamp_ntz`` values, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc

from vitalpanel.functions.columns import ColumnOrName, as_column


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the given date or timestamp."""
    return trunc(as_column(timestamp).cast("date"), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month of the given date or timestamp."""
    return trunc(as_column(timestamp).cast("date"), "month")
