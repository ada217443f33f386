"""Merge change feeds into a stored panel while preserving the effect of earlier feeds.

The stored table uses the feed's schema. Rows from the input panel have a null ``issued_at``; every
other row is the highest-precedence message so far for its key, including deletes. The table thus
holds the merged state of all feeds, and each feed writes only the keys that it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from vitalpanel.operators.duplicates import keep_first
from vitalpanel.operators.joins import join_null_safe
from vitalpanel.sources.incremental import UpsertTable
from vitalpanel.sources.warehouse import Warehouse


def sync_base_panel(table: UpsertTable, panel_tag: str, panel_df: DataFrame) -> None:
    """Write the input panel if it is new or has changed, reapplying previously merged changes."""
    if not (table.tag or "").startswith(panel_tag):
        changes_df = table.read().filter(col("issued_at").isNotNull())
        unchanged_df = join_null_safe(
            panel_df, changes_df.select(*table.keys), table.keys, "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(changes_df, allowMissingColumns=True), panel_tag
        )


def upsert_feed(
    table: UpsertTable,
    tag: str,
    messages_df: DataFrame,
    precedence_columns: Sequence[str],
) -> None:
    """Upsert the highest-precedence message per key among the incoming and stored messages.

    ``tag`` must start with the base panel's tag.
    """
    if table.tag != tag:
        existing_df = table.read(among=messages_df.select(*table.keys))
        candidates_df = existing_df.filter(col("issued_at").isNotNull()).unionByName(
            messages_df
        )
        table.upsert(
            keep_first(
                candidates_df, table.keys, [desc(name) for name in precedence_columns]
            ),
            tag,
        )


def quarantine_messages(
    warehouse: Warehouse, name: str, tag: str, messages_df: DataFrame, key: str
) -> None:
    """Upsert messages into a quarantine table, deduplicated across all feeds."""
    table = UpsertTable(
        warehouse.spark, warehouse.path(name), messages_df.schema, [key]
    )
    if table.tag != tag:
        table.upsert(messages_df.distinct(), tag)
    warehouse.point_view_at(name, table.query())
