"""Jobs that clean the yearly panel and write it to tables. The input is never modified."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.longevity import audits, cleaning
from vitalpanel.plans.steps import AuditError, validate_and_tag_inputs, record_metrics
from vitalpanel.sources.inputs import LIFE_PANEL
from vitalpanel.sources.warehouse import Warehouse

RAW_TABLE = "life_panel"
BACKUP_TABLE = "life_panel_backup"
DEDUPLICATED_TABLE = "life_panel_deduplicated"
CLEAN_TABLE = "clean_panel"

# In-place cleaning steps in execution order, keyed by the defect that each one addresses.
_CHANGES = {
    audits.SURPLUS_ROWS: cleaning.deduplicate,
    audits.MISSING_STATUSES: cleaning.fill_statuses,
    audits.MISSING_LIFE_EXPECTANCIES: cleaning.interpolate_life,
}


def delete_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Back up the raw yearly panel, then write it deduplicated by country and year."""
    tag = validate_and_tag_inputs(spark, data_dir, LIFE_PANEL)
    warehouse = Warehouse(spark, output_dir, database)
    backup_df = warehouse.table(BACKUP_TABLE).ensure(
        tag, lambda: LIFE_PANEL.read(spark, data_dir)
    )
    return write_audit_publish(
        warehouse, DEDUPLICATED_TABLE, tag, lambda: cleaning.deduplicate(backup_df)
    )


def clean_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Remove duplicates, fill statuses, interpolate life expectancy, and write the result."""
    tag = validate_and_tag_inputs(spark, data_dir, LIFE_PANEL)
    raw_df = LIFE_PANEL.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, database)
    return write_audit_publish(
        warehouse, CLEAN_TABLE, tag, lambda: cleaning.clean(raw_df)
    )


def life_clean_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Back up a table, clean it in place, and return a log of deleted rows and filled values.

    The table's tag records the last completed step, so an interrupted run resumes at the next one.
    """
    source_tag = validate_and_tag_inputs(spark, data_dir, LIFE_PANEL)
    warehouse = Warehouse(spark, output_dir, database)
    table = warehouse.table(RAW_TABLE)
    backup_df = warehouse.table(BACKUP_TABLE).ensure(
        source_tag, lambda: LIFE_PANEL.read(spark, data_dir)
    )

    tags = [source_tag, *(f"{source_tag}_after_{defect}" for defect in _CHANGES)]
    completed_steps = tags.index(table.tag) if table.tag in tags else 0
    current_df = table.ensure(tags[completed_steps], lambda: backup_df)
    for tag, defect in list(zip(tags[1:], _CHANGES))[completed_steps:]:
        current_df = write_audit_publish(
            warehouse, RAW_TABLE, tag, partial(_CHANGES[defect], current_df), defect
        )
    return audits.build_change_log(backup_df, current_df)


def write_audit_publish(
    warehouse: Warehouse,
    name: str,
    tag: str,
    build: Callable[[], DataFrame],
    only_defect: str | None = None,
) -> DataFrame:
    """Write a panel, record its remaining defect counts in ``<name>_audit``, then publish it.

    Missing values are only reported, since some cannot be filled. Duplicate keys fail the audit.
    If ``only_defect`` is set, only that defect is counted, in ``<name>_audit_<defect>``.
    """
    defects, suffix = (
        ([only_defect], f"audit_{only_defect}")
        if only_defect
        else (audits.DEFECTS, "audit")
    )

    def audit(staged_df: DataFrame) -> None:
        defect_counts = record_metrics(
            warehouse, f"{name}_{suffix}", audits.count_defects(staged_df, defects)
        )
        if duplicate_count := defect_counts.get(audits.SURPLUS_ROWS):
            raise AuditError(
                f"{duplicate_count} rows of {name} repeat a country and year"
            )

    return warehouse.table(name).ensure(tag, build, audit)
