"""Tests for the physical plan properties that performance at scale depends on."""

import re
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    get_final_plan,
    settings,
    collect_tuples,
)
from vitalpanel.epidemic import queries as epidemic
from vitalpanel.epidemic import sql, vaccination
from vitalpanel.longevity import cleaning
from vitalpanel.longevity import queries as longevity
from vitalpanel.operators import skew
from vitalpanel.plans import epidemic_tables
from vitalpanel.plans.sql import COVID_STAGED_DOSE_TOTALS
from vitalpanel.sources.inputs import DEATHS, LIFE_PANEL, VACCINATIONS
from vitalpanel.streaming import daily_reports


def test_location_filter_is_pushed_down_to_every_scan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(epidemic.covid_rolling_doses_location(spark, small_dir))
    scans = re.findall(r"FileScan.*", plan)
    assert scans and all("EqualTo(location,United States)" in scan for scan in scans)


def test_single_year_report_pushes_down_three_year_range(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(longevity.life_gdp_split(spark, small_dir))
    assert "GreaterThanOrEqual(year,2021), LessThanOrEqual(year,2023)" in plan


def test_report_cleaning_prunes_columns_and_shuffles_twice(spark, small_dir):
    plan = get_final_plan(longevity.life_min_max(spark, small_dir))
    assert (
        "struct<row_id:bigint,country:string,year:int,life_expectancy:string>" in plan
    )
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_both_imputation_steps_share_one_sort(spark, small_dir):
    plan = get_final_plan(cleaning.clean(LIFE_PANEL.read(spark, small_dir)))
    assert plan.partition("Exchange")[0].count("Sort [") == 1


def test_duplicates_are_dropped_before_first_shuffle(spark, small_dir):
    plan = get_final_plan(longevity.fill_label_from_entity(spark, small_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


def make_daily_record(location: str, day: int, seed: int) -> dict:
    base_row = {"continent": "North", "location": location, "date": date(2021, 1, day)}
    return base_row | {"population": seed * 7919, "new_vaccinations": str(seed * 7919)}


@pytest.fixture
def even_panels(data_dir: str) -> str:
    for source in (DEATHS, VACCINATIONS):
        uniform_rows = [
            make_daily_record(f"L{n}", day, n)
            for n in range(600)
            for day in range(1, 21)
        ]
        add_parquet_file(data_dir, source, uniform_rows)
    return data_dir


def max_task_share(
    df: DataFrame, task_id_fn: Callable[[], Column] = spark_partition_id
) -> float:
    """Return the fraction of all rows produced by the largest task."""
    row_counts = [
        count for _, count in collect_tuples(df.groupBy(task_id_fn()).count())
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize(
    ("query", "task"),
    [
        (epidemic.covid_rolling_dose_rate, spark_partition_id),
        (epidemic_tables.covid_rolling_doses_view, spark_partition_id),
        (daily_reports.stream_panel_join, input_file_name),
    ],
)
def test_join_key_skewed_on_both_sides_is_spread_across_tasks(
    spark, even_panels, query, task
):
    for source in (DEATHS, VACCINATIONS):
        add_parquet_file(even_panels, source, [make_daily_record("L7", 5, 7)] * 1999)
    joined_df = query(spark, even_panels)
    assert joined_df.count() == 2000 * 2000 + 600 * 20 - 1
    assert max_task_share(joined_df, task) < 0.25


@pytest.mark.parametrize(
    ("n_deaths", "n_doses"), [(12_000, 0), (0, 12_000), (300, 520)]
)
def test_skewed_join_key_is_split_without_changing_result(
    spark, even_panels, n_deaths, n_doses
):
    for source, count in ((DEATHS, n_deaths), (VACCINATIONS, n_doses)):
        add_parquet_file(
            even_panels,
            source,
            [make_daily_record("L7", 5, seed) for seed in range(count)],
        )
    rates_df = epidemic.covid_rolling_dose_rate(spark, even_panels)
    assert_matches_sql(rates_df, sql.COVID_ROLLING_DOSE_RATE, even_panels)
    assert max_task_share(rates_df) < 0.4
    assert get_final_plan(rates_df).count("FileScan") <= 4


@pytest.mark.parametrize(
    "pairing",
    [
        vaccination.rolling_doses,
        vaccination.daily_dose_sums,
        vaccination.vaccinated_by_country,
    ],
)
def test_unskewed_panels_are_shuffled_once_into_bounded_partitions(
    spark, monkeypatch, even_panels, pairing
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    panel_dfs = [source.read(spark, even_panels) for source in (DEATHS, VACCINATIONS)]
    plan = get_final_plan(pairing(*panel_dfs))
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\),", plan) == ["24"]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (epidemic.covid_vaccinated_by_country, sql.COVID_VACCINATED_BY_COUNTRY),
        (epidemic_tables.covid_rolling_doses_view, sql.COVID_ROLLING_DOSES_VIEW),
        (epidemic_tables.covid_staged_dose_totals, COVID_STAGED_DOSE_TOTALS),
    ],
    ids=["by_country", "view", "staged"],
)
def test_join_matches_sql_for_skewed_and_unskewed_locations(
    spark, awkward, data_dir, query, statement
):
    for source, n_copies in ((DEATHS, 2), (VACCINATIONS, 300)):
        albania_rows = [
            row for row in awkward[source.name] if row["location"] == "Albania"
        ]
        add_parquet_file(
            data_dir, source, awkward[source.name] + albania_rows[:5] * n_copies
        )
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_filter_on_view_is_pushed_down_to_scans(spark, small_dir):
    view_df = epidemic_tables.covid_rolling_doses_view(spark, small_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(view_df.filter("location = 'United States'"))
    scans = re.findall(r"FileScan.*row_index.*", plan)
    assert len(scans) == 2 and all(
        "EqualTo(location,United States)" in scan for scan in scans
    )


def test_median_split_shuffles_only_partial_aggregates(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(longevity.life_gdp_median_split(spark, small_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)
