"""Propagate labels across the rows of an entity.

These operators expect one row per entity and period, which bounds each window partition by the
number of periods. Rows with a null entity are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from vitalpanel.functions.parsing import is_blank


def resolve_entity_label(
    entity_col: str, label_col: str, priority: Sequence[str]
) -> Column:
    """Return the first label in ``priority`` found on any of the entity's rows, or null if none."""
    label_rank = coalesce(
        *(when(col(label_col) == label, i) for i, label in enumerate(priority))
    )
    best_rank = F.min(label_rank).over(Window.partitionBy(entity_col))
    return when(col(entity_col).isNotNull(), get(lit(list(priority)), best_rank))


def fill_blank_labels(
    panel_df: DataFrame, entity_col: str, label_col: str, priority: Sequence[str]
) -> DataFrame:
    """Fill null and empty labels with the entity's resolved label, if it has one."""
    fill_value = when(
        is_blank(label_col), resolve_entity_label(entity_col, label_col, priority)
    )
    return panel_df.withColumn(label_col, coalesce(fill_value, label_col))


def propagate_label(
    panel_df: DataFrame, entity_col: str, label_col: str, label: str
) -> DataFrame:
    """Set ``label`` on all rows of each entity that has it on any row, overwriting other values."""
    return panel_df.withColumn(
        label_col,
        coalesce(resolve_entity_label(entity_col, label_col, [label]), label_col),
    )
