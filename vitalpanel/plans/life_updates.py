"""Job that merges a change feed into the stored yearly panel."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.longevity import changes, cleaning
from vitalpanel.plans.merging import sync_base_panel, upsert_feed, quarantine_messages
from vitalpanel.plans.steps import validate_and_tag_inputs
from vitalpanel.sources.incremental import UpsertTable
from vitalpanel.sources.inputs import LIFE_CHANGES, LIFE_PANEL
from vitalpanel.sources.warehouse import Warehouse

RAW_TABLE = "edited_panel"
BACKUP_TABLE = "edited_panel_backup"
CLEAN_TABLE = "edited_panel_clean"
QUARANTINE_TABLE = "life_changes_quarantine"

# Both tables contain tombstones, which mark a raw row or a country's cleaned rows as deleted.
_IS_RAW_ROW = f"change_kind IS DISTINCT FROM '{changes.DELETE}'"
_IS_CLEAN_ROW = "row_id IS NOT NULL"


def life_changes_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored panel, and update its cleaned table.

    The first run writes the full panel; later runs write only the rows in their feed and the
    cleaned rows of the affected countries. The latest edit per row is retained permanently, so
    neither an out-of-order edit nor a changed input can revert an update or restore a deleted row.
    The version of the table before the last feed remains readable as the backup.
    """
    base_tag = validate_and_tag_inputs(spark, data_dir, LIFE_PANEL)
    feed_tag = validate_and_tag_inputs(spark, data_dir, LIFE_CHANGES)
    panel_df = LIFE_PANEL.read(spark, data_dir)
    edits_df = LIFE_CHANGES.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, database)
    raw_table = UpsertTable(
        spark, warehouse.path(RAW_TABLE), edits_df.schema, ["row_id"]
    )
    clean_schema = cleaning.cast_life_expectancy(panel_df).schema
    clean_table = UpsertTable(
        spark, warehouse.path(CLEAN_TABLE), clean_schema, ["country"]
    )

    sync_base_panel(raw_table, base_tag, panel_df)
    _sync_cleaned_table(clean_table, raw_table)
    quarantine_messages(
        warehouse,
        QUARANTINE_TABLE,
        feed_tag,
        changes.filter_invalid_edits(edits_df),
        "change_id",
    )
    upsert_feed(
        raw_table,
        f"{base_tag}_{feed_tag}",
        changes.filter_valid_edits(edits_df),
        changes.PRECEDENCE_COLUMNS,
    )
    columns = ", ".join(panel_df.columns)
    backup_query = raw_table.query(before_last_change=True)
    for name, query in ((BACKUP_TABLE, backup_query), (RAW_TABLE, raw_table.query())):
        warehouse.point_view_at(
            name, f"SELECT {columns} FROM ({query}) WHERE {_IS_RAW_ROW}"
        )
    _sync_cleaned_table(clean_table, raw_table)
    return warehouse.point_view_at(
        CLEAN_TABLE, f"SELECT * FROM ({clean_table.query()}) WHERE {_IS_CLEAN_ROW}"
    )


def _sync_cleaned_table(clean_table: UpsertTable, raw_table: UpsertTable) -> None:
    """Sync the cleaned table with the raw table, which is at most one change ahead."""
    if clean_table.tag == raw_table.tag:
        return
    edited_df = raw_table.read().filter(_IS_RAW_ROW).select(*LIFE_PANEL.columns)
    last_change_df = raw_table.last_change()
    if last_change_df is None:
        clean_table.replace(cleaning.clean(edited_df), raw_table.tag)
    else:
        clean_table.upsert(
            changes.reclean_affected_countries(
                clean_table.read(), edited_df, last_change_df
            ),
            raw_table.tag,
        )
