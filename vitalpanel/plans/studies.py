"""End-to-end pipelines for the two studies, each writing all its outputs to one database.

Shared intermediate results are materialized first and read by the downstream outputs. For sorted
outputs, reading the files in filename order yields the rows in sort order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.epidemic import cases, indicators, vaccination, views
from vitalpanel.epidemic.layout import Layout
from vitalpanel.longevity import audits, cleaning, reports
from vitalpanel.operators.caching import cached
from vitalpanel.plans.life_cleaning import (
    CLEAN_TABLE,
    DEDUPLICATED_TABLE,
    write_audit_publish,
)
from vitalpanel.plans.steps import (
    validate_and_tag_inputs,
    count_output_rows,
    store_tables_concurrently,
)
from vitalpanel.sources.inputs import DEATHS, LIFE_PANEL, VACCINATIONS
from vitalpanel.sources.warehouse import Warehouse


def life_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Audit and clean the yearly panel, write every report, and return each output's row count."""
    tag = validate_and_tag_inputs(spark, data_dir, LIFE_PANEL)
    warehouse = Warehouse(spark, output_dir, database)
    raw_df = warehouse.mount(LIFE_PANEL, data_dir)
    deduplicated_df = warehouse.table(DEDUPLICATED_TABLE).ensure(
        tag, partial(cleaning.deduplicate, raw_df)
    )
    cleaned_df = write_audit_publish(
        warehouse, CLEAN_TABLE, tag, partial(cleaning.fill, deduplicated_df)
    )
    builders = {
        "life_increase_extremes": partial(reports.increase_extremes, cleaned_df),
        "number_duplicates": partial(audits.numbered_rows, raw_df),
        "find_duplicate_keys": partial(audits.duplicate_keys, raw_df),
        "missing_rows": partial(audits.blank_values, deduplicated_df),
        "preview_interpolation": partial(audits.interpolation_preview, deduplicated_df),
        "life_status_values": partial(reports.status_values, deduplicated_df),
        "life_countries_with_status": partial(
            reports.countries_with_status, deduplicated_df
        ),
        "life_country_history": partial(reports.country_history, deduplicated_df),
        "life_min_max": partial(reports.min_max, cleaned_df),
        "life_min_max_valid": partial(reports.min_max_valid, cleaned_df),
        "life_increase": partial(reports.increase, cleaned_df),
        "life_by_year": partial(reports.by_year, cleaned_df),
        "life_vs_bmi": partial(reports.versus_bmi, cleaned_df),
        "life_vs_bmi_valid": partial(reports.versus_bmi_valid, cleaned_df),
        "life_bmi_extremes": partial(reports.bmi_extremes, cleaned_df),
        "life_vs_gdp": partial(reports.versus_gdp, cleaned_df),
        "life_gdp_snapshot": partial(reports.gdp_snapshot, cleaned_df),
        "life_gdp_split": partial(reports.gdp_split, cleaned_df),
        "life_by_status": partial(reports.by_status, cleaned_df),
        "life_by_status_counts": partial(reports.by_status_with_counts, cleaned_df),
        "life_rolling_mortality": partial(reports.rolling_mortality, cleaned_df),
    }
    outputs = {
        CLEAN_TABLE: cleaned_df,
        **store_tables_concurrently(warehouse, tag, builders),
    }
    downstream_builders = {
        "surplus_duplicates": partial(audits.surplus_rows, outputs["number_duplicates"])
    }
    return count_output_rows(
        spark, outputs | store_tables_concurrently(warehouse, tag, downstream_builders)
    )


def covid_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write every epidemic report, the staging table and both views; return output row counts."""
    tag = validate_and_tag_inputs(spark, data_dir, DEATHS, VACCINATIONS)
    warehouse = Warehouse(spark, output_dir, database)
    deaths_df = warehouse.mount(DEATHS, data_dir)
    vaccinations_df = warehouse.mount(VACCINATIONS, data_dir)
    layout = Layout.of(deaths_df, vaccinations_df)
    panel_dfs = (deaths_df, vaccinations_df)
    sorted_deaths_df = cases.sort_by_location_and_date(deaths_df, layout.partitions)
    rolling_view_df = views.publish_rolling_doses(warehouse, layout)
    rollup_view_df = views.publish_vaccinated_by_rollup(warehouse)
    builders = {
        "covid_staged_dose_totals": partial(
            vaccination.staged_dose_totals, *panel_dfs, warehouse, layout
        ),
        "covid_rolling_doses_view": lambda: rolling_view_df,
        "covid_rolling_doses_location": partial(
            vaccination.rolling_doses_of, *panel_dfs
        ),
        "covid_vaccinated_by_country": partial(
            vaccination.vaccinated_by_country, *panel_dfs, layout
        ),
        "covid_vaccinated_by_rollup": lambda: rollup_view_df,
        "covid_daily_doses": partial(vaccination.daily_doses, vaccinations_df),
        "covid_deaths_sorted": lambda: sorted_deaths_df,
        "covid_case_fatality": partial(cases.case_fatality, deaths_df),
        "covid_cumulative_counts": partial(cases.cumulative_counts, deaths_df),
        "covid_peak_infection": partial(cases.peak_infection, deaths_df),
        "covid_deaths_by_country": partial(
            cases.highest_death_count, deaths_df, by="location"
        ),
        "covid_deaths_by_continent": partial(
            cases.highest_death_count, deaths_df, by="continent"
        ),
        "covid_global_totals": partial(cases.global_totals, deaths_df),
        "covid_global_daily": partial(cases.global_daily, deaths_df),
        "covid_life_by_gdp": partial(indicators.life_by_gdp, vaccinations_df),
        "covid_gdp_by_life": partial(indicators.gdp_by_life, vaccinations_df),
    }
    # Cache so that the three outputs ordered by location and date share a single sort.
    with cached(sorted_deaths_df):
        outputs = store_tables_concurrently(warehouse, tag, builders)
        rolling_doses_df = outputs["covid_rolling_doses_view"]
        downstream_builders = {
            "covid_rolling_dose_rate": partial(
                vaccination.with_dose_rate, rolling_doses_df
            ),
            "covid_daily_counts": partial(cases.daily_counts, sorted_deaths_df),
            "covid_infection_rate": partial(cases.infection_rate, sorted_deaths_df),
        }
        return count_output_rows(
            spark,
            outputs | store_tables_concurrently(warehouse, tag, downstream_builders),
        )
