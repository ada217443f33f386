"""Jobs that build tables, views and exports from the daily panels."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.epidemic import cleaning, coverage, revisions, vaccination, views
from vitalpanel.epidemic.panels import DAY_KEY, drop_null_keys
from vitalpanel.operators.duplicates import find_duplicate_keys
from vitalpanel.plans.merging import sync_base_panel, upsert_feed, quarantine_messages
from vitalpanel.plans.steps import AuditError, validate_and_tag_inputs
from vitalpanel.sources import csv_files
from vitalpanel.sources.incremental import UpsertTable
from vitalpanel.sources.inputs import DEATHS, REVISIONS, VACCINATIONS
from vitalpanel.sources.tables import VersionedFolder
from vitalpanel.sources.warehouse import Warehouse

CLEAN_TABLE = "clean_daily_panel"
PANEL_TABLE = "covid_deaths"
QUARANTINE_TABLE = "covid_revisions_quarantine"
HISTORY_TABLE = "global_totals_history"
DASHBOARD_FOLDER = "country_dashboard"


def covid_clean_daily_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write both daily panels to one table with exactly one row per country and calendar day."""
    tag = validate_and_tag_inputs(spark, data_dir, DEATHS, VACCINATIONS)
    deaths_df = DEATHS.read(spark, data_dir)
    vaccinations_df = VACCINATIONS.read(spark, data_dir)

    def audit(staged_df: DataFrame) -> None:
        if duplicate_count := find_duplicate_keys(staged_df, DAY_KEY, "rows").count():
            raise AuditError(
                f"{duplicate_count} days of {CLEAN_TABLE} have more than one row"
            )

    table = Warehouse(spark, output_dir, database).table(CLEAN_TABLE)
    return table.ensure(
        tag, lambda: cleaning.daily_panel(deaths_df, vaccinations_df), audit
    )


def covid_staged_dose_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Stage daily dose sums in a typed table, then report each country's total from it."""
    panel_dfs = [
        source.read_checked(spark, data_dir) for source in (DEATHS, VACCINATIONS)
    ]
    return vaccination.staged_dose_totals(
        *panel_dfs, Warehouse(spark, output_dir, database)
    )


def covid_rolling_doses_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the running dose totals as the view percent_population_vaccinated, and read it."""
    warehouse = Warehouse(spark, output_dir, database)
    warehouse.mount(DEATHS, data_dir)
    warehouse.mount(VACCINATIONS, data_dir)
    return views.publish_rolling_doses(warehouse)


def covid_vaccinated_by_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the people vaccinated per roll-up as the view pop_vs_vac, and read it."""
    warehouse = Warehouse(spark, output_dir, database)
    warehouse.mount(VACCINATIONS, data_dir)
    return views.publish_vaccinated_by_rollup(warehouse)


def covid_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert corrected and late-arriving rows into the stored case panel, quarantining null keys.

    The first run writes the full panel; later runs write only the days revised by their feed. If
    the input panel changes, the revisions from all earlier feeds are reapplied to it.
    """
    base_tag = validate_and_tag_inputs(spark, data_dir, DEATHS)
    feed_tag = validate_and_tag_inputs(spark, data_dir, REVISIONS)
    deaths_df = DEATHS.read(spark, data_dir)
    revisions_df = REVISIONS.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, database)
    table = UpsertTable(
        spark, warehouse.path(PANEL_TABLE), revisions_df.schema, DAY_KEY
    )
    sync_base_panel(table, base_tag, deaths_df)
    quarantine_messages(
        warehouse,
        QUARANTINE_TABLE,
        feed_tag,
        revisions.find_null_key_revisions(revisions_df),
        "revision_id",
    )
    upsert_feed(
        table,
        f"{base_tag}_{feed_tag}",
        drop_null_keys(revisions_df),
        revisions.PRECEDENCE_COLUMNS,
    )
    columns = ", ".join([*deaths_df.columns, "revision_id"])
    return warehouse.point_view_at(
        PANEL_TABLE, f"SELECT {columns} FROM ({table.query()})"
    )


def covid_global_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write a snapshot of the global totals as of the end of each month that has revisions.

    A late-arriving revision can change a past month, so the history is fully overwritten.
    """
    tag = validate_and_tag_inputs(spark, data_dir, DEATHS, REVISIONS)
    deaths_df = DEATHS.read(spark, data_dir)
    revisions_df = REVISIONS.read(spark, data_dir)
    history_table = Warehouse(spark, output_dir, database).table(HISTORY_TABLE)
    return history_table.ensure(
        tag, lambda: revisions.totals_as_of_month_end(deaths_df, revisions_df)
    )


def covid_country_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each country's latest metrics as CSV for a visualisation tool, and read them back."""
    tag = validate_and_tag_inputs(spark, data_dir, DEATHS, VACCINATIONS)
    metrics_df = coverage.get_latest_metrics(
        DEATHS.read(spark, data_dir), VACCINATIONS.read(spark, data_dir)
    )
    export_folder = VersionedFolder(
        spark, Warehouse(spark, output_dir).path(DASHBOARD_FOLDER)
    )
    export = export_folder.ensure(
        tag, lambda path: csv_files.write_export(metrics_df, path)
    )
    # Exported locations are never null, so an empty field represents the empty string.
    return csv_files.read_export(spark, export.path, metrics_df.schema).fillna(
        {"location": ""}
    )
