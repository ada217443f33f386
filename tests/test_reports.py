"""Report tests with hand-computed results, plus sort order and view behavior checks."""

from datetime import date

import pytest

from tests.support import assert_same_rows, make_input_df, collect_tuples
from vitalpanel.cli import discover_queries
from vitalpanel.epidemic import cases, coverage, vaccination
from vitalpanel.longevity import cleaning, reports
from vitalpanel.plans import epidemic_tables
from vitalpanel.sources.inputs import DEATHS, LIFE_PANEL, VACCINATIONS

LOCATION_DATE_ORDER = ["location", "date"], False
EXPECTED_SORT_ORDERS = {
    "covid_deaths_sorted": LOCATION_DATE_ORDER,
    "covid_daily_counts": LOCATION_DATE_ORDER,
    "covid_case_fatality": LOCATION_DATE_ORDER,
    "covid_infection_rate": LOCATION_DATE_ORDER,
    "covid_peak_infection": (["percent_population_infected"], True),
    "covid_deaths_by_country": (["total_death_count"], True),
    "covid_deaths_by_continent": (["total_death_count"], True),
    "covid_global_daily": (["date"], False),
    "covid_rolling_doses_location": (["date"], False),
    "covid_staged_dose_totals": (["total_vaccines"], True),
    "covid_vaccinated_by_country": (["vaccine_percentage"], True),
    "covid_vaccinated_by_rollup": (["total_vac"], True),
    "covid_life_by_gdp": (["gdp_per_capita"], False),
    "covid_gdp_by_life": (["avg_life_expectancy"], False),
    "life_increase": (["life_increase"], True),
    "life_by_year": (["year"], False),
    "life_vs_bmi": (["avg_bmi"], False),
    "life_vs_bmi_valid": (["avg_bmi"], False),
    "life_bmi_extremes": (["rank"], False),
    "life_gdp_snapshot": (["gdp"], False),
}


def day(day_of_month: int) -> date:
    return date(2021, 1, day_of_month)


@pytest.mark.parametrize("name", EXPECTED_SORT_ORDERS)
def test_sorted_reports_treat_null_as_smallest(spark, awkward_dir, name):
    columns, descending = EXPECTED_SORT_ORDERS[name]
    rows = discover_queries()[name](spark, awkward_dir).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in columns] for row in rows
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_rolling_doses_skip_nulls_and_unmatched_dates(spark):
    death_rows = [("North", "A", day(n), 200) for n in range(1, 6)]
    doses = [(1, None), (2, "50"), (3, "n/a"), (5, "150.9"), (5, "50"), (6, "999")]
    rolling_df = vaccination.rolling_doses(
        make_input_df(spark, DEATHS, "continent location date population", death_rows),
        make_input_df(
            spark,
            VACCINATIONS,
            "location date new_vaccinations",
            [("A", day(n), raw_value) for n, raw_value in doses],
        ),
    )
    rates_df = vaccination.with_dose_rate(rolling_df)
    assert sorted(
        collect_tuples(
            rates_df, "date", "rolling_people_vaccinated", "vaccine_percentage"
        )
    ) == [
        (day(1), None, None),
        (day(2), 50, 25.0),
        (day(3), 50, 25.0),
        (day(5), 250, 125.0),
        (day(5), 250, 125.0),
    ]


def test_global_totals_exclude_rollups_and_zero_case_days(spark):
    rows = [("North", 30, 3), ("", 10, None), ("North", 0, 50), (None, 1000, 100)]
    deaths_df = make_input_df(spark, DEATHS, "continent new_cases new_deaths", rows)
    assert collect_tuples(cases.global_totals(deaths_df)) == [(40, 3, 7.5)]
    assert collect_tuples(cases.global_totals(deaths_df.filter("new_cases = 0"))) == [
        (None, None, None)
    ]


def test_seven_day_window_spans_calendar_days_not_rows(spark):
    rows = [
        ("North", "A", day(n), count)
        for n, count in [(1, 1), (7, 10), (7, 5), (8, 100)]
    ]
    deaths_df = make_input_df(spark, DEATHS, "continent location date new_cases", rows)
    incidence_df = cases.seven_day_incidence(deaths_df)
    expected = [(day(1), 1, 1), (day(7), 2, 11), (day(8), 2, 110)]
    assert (
        sorted(collect_tuples(incidence_df, "date", "reported_days", "cases_7d"))
        == expected
    )


def test_coverage_is_forward_filled_but_not_backfilled(spark):
    death_rows = [("North", "A", day(n), 70, 10, 1) for n in (1, 3, 9, 20)]
    vaccination_rows = [("A", day(2), "21"), ("A", day(9), "n/a"), ("A", day(20), "99")]
    bands_df = coverage.fatality_by_coverage(
        make_input_df(
            spark,
            DEATHS,
            "continent location date population new_cases new_deaths",
            death_rows,
        ),
        make_input_df(
            spark, VACCINATIONS, "location date people_vaccinated", vaccination_rows
        ),
    )
    assert dict(collect_tuples(bands_df, "coverage_band", "day_count")) == {
        None: 1,
        30: 2,
        100: 1,
    }


def test_gdp_split_includes_threshold_value_in_both_groups(spark):
    rows = [(2022, 0, "78"), (2022, 900, "60"), (2022, 1800, "70"), (2022, 5000, "80")]
    panel_df = cleaning.cast_life_expectancy(
        make_input_df(spark, LIFE_PANEL, "year gdp life_expectancy", rows)
    )
    assert collect_tuples(reports.gdp_split(panel_df)) == [(2, 75.0, 3, 69.33)]
    assert collect_tuples(reports.gdp_split(panel_df, year=1990)) == [
        (None, None, None, None)
    ]


def test_decline_yields_positive_life_increase_and_negative_life_change(spark):
    rows = [("A", 1, "70.2"), ("A", 2, "60.1"), ("B", 1, "0"), ("B", 2, "50")]
    raw_df = make_input_df(spark, LIFE_PANEL, "country year life_expectancy", rows)
    panel_df = cleaning.cast_life_expectancy(raw_df)
    assert collect_tuples(reports.increase(panel_df), "country", "life_increase") == [
        ("A", 10.1)
    ]
    changes = collect_tuples(
        reports.compute_first_last_change(panel_df), "country", "life_change"
    )
    assert sorted(changes) == [("A", -10.1), ("B", 0.0)]


@pytest.mark.parametrize(
    ("publish", "view"),
    [
        (epidemic_tables.covid_rolling_doses_view, "percent_population_vaccinated"),
        (epidemic_tables.covid_vaccinated_by_rollup, "pop_vs_vac"),
    ],
)
def test_view_is_replaceable_not_materialized_and_visible_across_sessions(
    spark, small_dir, awkward_dir, publish, view
):
    publish(spark, small_dir, database="views_test")
    published_rows = collect_tuples(publish(spark, awkward_dir, database="views_test"))
    assert_same_rows(
        collect_tuples(spark.newSession().table(f"views_test.{view}")), published_rows
    )
    input_files = spark.table(view).inputFiles()
    assert input_files and all(awkward_dir in path for path in input_files)
