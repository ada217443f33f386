"""Query tests on small inputs, with expected results computed by hand rather than from SQL."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import INPUTS, add_parquet_file, assert_same_rows, collect_tuples
from vitalpanel.cli import discover_queries
from vitalpanel.sources.inputs import (
    DEATHS,
    LIFE_PANEL,
    POPULATION_ESTIMATES,
    REVISIONS,
    VACCINATIONS,
)

D1, D2, D3, D4, D5, D6, D7 = (date(2021, 1, day) for day in range(1, 8))


@pytest.fixture
def given(data_dir):
    """Create empty inputs and return a function that appends rows. Yearly rows get sequential IDs."""
    for source in INPUTS:
        add_parquet_file(data_dir, source, [])

    def add_rows(source, columns, *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        add_parquet_file(
            data_dir,
            source,
            [{"row_id": n} | record for n, record in enumerate(records)],
        )

    return add_rows


@pytest.fixture
def expect(spark, data_dir):
    def assert_query_result(query_name, *expected_rows, **kwargs):
        assert_same_rows(
            collect_tuples(discover_queries()[query_name](spark, data_dir, **kwargs)),
            expected_rows,
        )

    return assert_query_result


def test_join_audit(given, expect):
    given(
        DEATHS,
        "location date",
        ("A", D1),
        ("A", D1),
        ("A", D2),
        ("A", None),
        (None, D1),
    )
    given(
        VACCINATIONS,
        "location date",
        *[("A", D1)] * 3,
        ("A", None),
        (None, D1),
        ("B", D1),
    )
    expect(
        "covid_join_audit",
        ("A", 4, 4, 2, 1, 6, 1),
        (None, 1, 1, 1, 1, 0, 0),
        ("B", 0, 1, 0, 1, 0, 0),
    )


def test_audits_find_duplicates_cumulative_mismatches_and_gaps(given, expect):
    given(
        DEATHS,
        "location date total_cases new_cases total_deaths new_deaths",
        ("A", D1, 10, 10, 1, 1),
        *[("A", D2, 14, 3, 1, None)] * 2,
        ("A", D2, 15, 2, None, 1),
        ("A", D3, 20, 5, 2, None),
        ("A", D6, 99, 1, 9, 1),
        *[("A", None, 1, 1, 1, 1), (None, D4, 1, 1, 1, 1)] * 2,
    )
    expect("covid_repeated_days", ("A", D2, 3, 2, 5))
    mismatches = [("A", D2, "cases", 10, 15, 3, 2), ("A", D2, "deaths", 1, 1, 1, -1)]
    expect("covid_counter_audit", *mismatches)
    expect("covid_reporting_gaps", ("A", D4, D5, 2))


def test_unparseable_doses(given, expect):
    rows = [
        ("A", raw_value) for raw_value in ("12", "1,234", "12,34", "N/A", " ", None)
    ]
    given(VACCINATIONS, "location new_vaccinations", *rows, ("B", " 7.5 "))
    expect("covid_unreadable_doses", ("A", 4, 3, 1, 1234))


def test_rollup_reconciliation(given, expect):
    given(
        DEATHS,
        "continent location date new_cases",
        *[("North", "A", D1, 5), ("North", "A", D1, 3), ("North", "North", D1, 2)],
        *[(None, "North", D1, 9), (None, "World", D1, 50), (None, "North", D2, 4)],
        *[("", "B", D1, None), ("North", None, D1, 100)],
    )
    expect(
        "covid_rollup_reconciliation",
        ("North", D1, 2, 7, 9, 2),
        ("", D1, 1, None, None, None),
    )


def test_death_and_infection_rankings(given, expect):
    given(
        DEATHS,
        "continent location date population total_cases total_deaths",
        ("North", "United States", D1, 1000, 800, 1),
        ("North", "United States", D2, 1000, 0, 30),
        ("North", "Isles", D1, 3000, 300, 10),
        ("", "Nobody", D1, 0, 5, 7),
        (None, "World", D1, 8000, 2000, 99),
    )
    expected_us_rows = [
        ("United States", D1, 800, 1, 0.13),
        ("United States", D2, 0, 30, None),
    ]
    expect("covid_case_fatality", *expected_us_rows)
    expect("covid_case_fatality", ("World", D1, 2000, 99, 4.95), pattern="w_RLD")
    expect(
        "covid_peak_infection",
        *[("United States", 1000, 800, 80.0), ("World", 8000, 2000, 25.0)],
        *[("Isles", 3000, 300, 10.0), ("Nobody", 0, 5, None)],
    )
    expect(
        "covid_deaths_by_country", ("United States", 30), ("Isles", 10), ("Nobody", 7)
    )
    expect("covid_deaths_by_continent", ("North", 30), ("", 7))
    expect("covid_continent_death_rates", ("North", 2, 40, 4000, 1000.0))


def test_people_vaccinated(given, expect):
    given(
        DEATHS,
        "location date population",
        ("A", D1, 200),
        ("A", D2, 200),
        ("World", D1, 5),
    )
    given(
        VACCINATIONS,
        "continent location date population people_vaccinated",
        *[("North", "A", D1, 100, "9"), ("North", "A", D2, 100, " 25.5 ")],
        *[
            ("North", "A", D3, 100, "69"),
            ("North", "A", D4, 100, "1,000"),
            ("", "B", D1, 10, "0"),
        ],
        *[(None, "World", D1, 800, "9"), (None, "World", D2, 800, "101")],
        (None, "Sea", D1, 0, "1"),
    )
    expect("covid_vaccinated_by_country", ("A", 200, 25, 12.75))
    expect(
        "covid_vaccinated_by_rollup", ("World", 800, 101, 12.63), ("Sea", 0, 1, None)
    )
    expect("covid_coverage_milestones", ("A", D1, D2, D2, D3, None))


def test_country_indicators(given, expect):
    given(
        VACCINATIONS,
        "continent location gdp_per_capita life_expectancy",
        *[
            ("North", "A", 9.0, 70.01),
            ("North", "A", 9.0, 70.02),
            ("North", "A", None, 1.0),
        ],
        *[
            ("", "B", 0.0, 80.0),
            ("North", "North", 1.0, 1.0),
            (None, "World", 1.0, 1.0),
        ],
    )
    for query_name in ("covid_life_by_gdp", "covid_gdp_by_life"):
        expect(query_name, ("A", 9.0, 70.02), ("B", 0.0, 80.0))


def test_dashboard_and_outcomes_by_development(given, expect):
    given(
        DEATHS,
        "continent location date population total_cases total_deaths",
        *[
            ("N", "United States", D1, 1000, 900, 5),
            ("N", "United States", D2, None, 50, None),
        ],
        *[("N", "United States", D2, None, 100, None), ("N", "B", D1, 3000, 300, None)],
        *[("N", "C", D1, 10, None, None), ("N", "Empty", D1, 0, 4, 1)],
        (None, "World", D1, 9, 9, 9),
    )
    vaccination_rows = [
        ("N", "B", D1, "900"),
        ("N", "B", D3, "600.5"),
        ("N", "B", D4, "n/a"),
    ]
    given(VACCINATIONS, "continent location date people_vaccinated", *vaccination_rows)
    given(
        LIFE_PANEL,
        "country year status gdp",
        *[
            ("United States of America", 2022, "Developed", 1800),
            ("Empty", 2022, "Developed", 1),
        ],
        *[("B", 2022, "", 5000), ("B", 2021, "Developing", 0)],
    )
    expect(
        "covid_country_dashboard",
        ("United States", D2, 1000, 100, 5, None, 10.0, 5.0, None),
        ("B", D1, 3000, 300, None, 600, 10.0, None, 20.0),
        ("C", D1, 10, None, None, None, None, None, None),
        ("Empty", D1, 0, 4, 1, None, None, 25.0, None),
    )
    us_stats = (1, 1000, 1e4, 500.0, None)
    b_stats = (1, 3000, 1e4, None, 20.0)
    empty_stats = (0, *[None] * 4)
    expect(
        "covid_outcomes_by_development",
        *[
            ("Developed", *us_stats),
            ("Developing", *b_stats),
            ("high_gdp", 2, 4000, 1e4, 500.0, 20.0),
        ],
        *[("low_gdp", *us_stats), ("unmatched", 1, 10, None, None, None)],
    )
    expect(
        "covid_outcomes_by_development",
        *[
            ("Developed", *empty_stats),
            ("Developing", *b_stats),
            ("high_gdp", *b_stats),
            ("low_gdp", *empty_stats),
        ],
        ("unmatched", 2, 1010, 1e4, 500.0, None),
        year=2021,
        threshold=0,
    )


def test_clean_daily_panel(given, expect):
    given(
        DEATHS,
        "continent location date population total_cases new_cases",
        *[("North", "A", D1, 100, 10, 10), ("North", "A", D1, 0, 9, 11)],
        *[
            ("South", "A", D4, -1, 8, None),
            (None, "A", D6, 5, 5, 5),
            ("North", "A", None, 5, 5, 5),
        ],
    )
    given(
        VACCINATIONS,
        "continent location date area_code new_vaccinations people_vaccinated",
        *[("", "A", D2, "x", "5", "7"), ("", "A", D2, "x", "3", "20.9")],
        *[("", "A", D2, None, "-2", None), ("", "A", D2, None, "-4", None)],
        ("North", "A", D4, "x", "1,000", "n/a"),
    )
    expect(
        "covid_clean_daily_panel",
        ("North", "A", D1, True, 100, 10, 11, None, None, None, None),
        ("", "A", D2, True, 100, 10, None, None, None, 20, 3),
        ("", "A", D3, False, 100, 10, None, None, None, 20, None),
        ("South", "A", D4, True, 100, 8, None, None, None, 20, None),
    )


def test_population_repair(given, expect):
    columns = "location date population"
    given(
        DEATHS,
        columns,
        ("A", D1, None),
        ("A", D2, 20),
        *[("A", D4, 0)] * 2,
        ("A", None, 0),
    )
    given(
        VACCINATIONS,
        columns,
        ("A", D2, -1),
        ("A", D5, None),
        ("a", D2, None),
        (None, None, 3),
    )
    given(
        POPULATION_ESTIMATES,
        columns,
        ("A", D2, 21),
        ("A", D6, 60),
        ("A", D5, 0),
        ("A", None, 9),
    )
    deaths_prefix = ("covid_deaths", None)
    vaccinations_prefix = ("covid_vaccinations", None)
    expect(
        "covid_population_repair",
        *[
            (*deaths_prefix, "A", D1, None, 21, D2),
            (*deaths_prefix, "A", D2, 20, 20, None),
        ],
        *[(*deaths_prefix, "A", D4, 0, 21, D2)] * 2,
        (*deaths_prefix, "A", None, 0, None, None),
        *[
            (*vaccinations_prefix, "A", D2, -1, 21, D2),
            (*vaccinations_prefix, "A", D5, None, 60, D6),
        ],
        *[
            (*vaccinations_prefix, "a", D2, None, None, None),
            (*vaccinations_prefix, None, None, 3, 3, None),
        ],
    )


def test_case_death_lag(given, expect):
    signal = [n % 11 + n // 11 % 2 * n % 3 for n in range(80)]
    lagged_rows = [
        ("N", "Late", D1 + timedelta(n), 50 * signal[n + 5], signal[n])
        for n in range(75)
    ]
    periodic_rows = [
        ("N", "Periodic", D1 + timedelta(n), 10 * (n % 3), (n - 1) % 3)
        for n in range(90)
    ]
    constant_rows = [("N", "Constant", D1 + timedelta(n), n, 1) for n in range(90)]
    short_rows = [
        ("N", "Short", D1 + timedelta(n), n, n) for n in range(73) if n not in (30, 31)
    ]
    rows = [*lagged_rows, *lagged_rows, *periodic_rows, *constant_rows, *short_rows]
    given(DEATHS, "continent location date new_cases new_deaths", *rows)
    for max_lag in (28, 5):
        expected = [("Late", 5, 64, 1.0, 2.0), ("Periodic", 1, 83, 1.0, 10.0)]
        expect("covid_case_death_lag", *expected, max_lag_days=max_lag)


def test_monotone_totals(given, expect):
    daily_totals = [
        (D1, 5, 2),
        (D2, 20, None),
        (D2, 1, None),
        (D3, None, 3),
        (D4, 12, 1),
        (None, 0, 0),
    ]
    rows = [*(("A", *values) for values in daily_totals), ("B", D5, 0, 0)]
    given(DEATHS, "location date total_cases total_deaths", *rows)
    expect(
        "covid_monotone_totals",
        *[
            ("A", D1, 5, 2, 5, 1),
            ("A", D2, 20, None, 12, None),
            ("A", D3, None, 3, None, 1),
        ],
        *[("A", D4, 12, 1, 12, 1), ("B", D5, 0, 0, 0, 0)],
    )


def test_wave_detection_with_weekly_reporting(given, expect):
    weeks = [D1 + timedelta(weeks=n) for n in range(6)]
    rows = [
        ("N", "A", day, 100_000, n) for day, n in zip(weeks, [10, 60, 90, 90, 20, 55])
    ]
    given(
        DEATHS,
        "continent location date population new_cases",
        *rows,
        (None, "World", D1, 1, 1),
    )
    expect("covid_waves", ("A", 1, *weeks[1:4], 90.0), ("A", 2, *[weeks[5]] * 3, 55.0))
    expect("covid_waves", ("A", 1, weeks[1], weeks[2], weeks[5], 90.0), incidence=15)


def test_revision_impact(given, expect):
    earlier_ts = datetime(2021, 2, 1)
    later_ts = datetime(2021, 3, 1)
    given(
        DEATHS,
        "location date new_cases new_deaths",
        *[("A", D1, 10, 1)] * 2,
        ("B", D1, 7, 7),
    )
    given(
        REVISIONS,
        "revision_id issued_at location date new_cases new_deaths",
        *[
            (1, later_ts, "A", D1, 12, None),
            (2, earlier_ts, "A", D1, 99, 99),
            (3, later_ts, "A", None, 5, 5),
        ],
        *[(4, later_ts, "A", D2, 3, 1)] * 2,
    )
    expect("covid_revision_impact", ("A", 1, 1, -5, -1))


def test_revision_delays_with_custom_lateness_threshold(given, expect):
    sunday = datetime(2021, 1, 10, 23)
    revision_rows = [(day.day, sunday, "A", day) for day in (D1, D1, D6, D7)]
    given(
        REVISIONS,
        "revision_id issued_at location date",
        *revision_rows,
        (4, sunday, None, D1),
    )
    expect("stream_revision_delays", (D4, None, 3, 2, 16 / 3, 9), late_after_days=3)


def test_missing_values_and_interpolation_preview(given, expect):
    given(
        LIFE_PANEL,
        "country year status life_expectancy",
        *[
            ("A", 2018, "Developed", "50.9"),
            ("A", 2019, "", ""),
            ("A", 2020, " ", " 51.8 "),
        ],
        *[("A", 2021, " ", "n/a"), ("A", 2022, " ", None), ("A", 2019, None, "1")],
        (None, 2019, None, "0"),
    )
    null_metrics = (None, None, None)
    expect(
        "missing_rows",
        ("status", 1, "A", 2019, "", "", *null_metrics, False),
        ("life_expectancy", 1, "A", 2019, "", "", *null_metrics, False),
        ("life_expectancy", 4, "A", 2022, " ", None, *null_metrics, True),
        ("status", 6, None, 2019, None, "0", *null_metrics, True),
    )
    expect(
        "preview_interpolation",
        ("A", 2019, "", 2018, 50.9, 2020, 51.8, 51.4),
        ("A", 2021, "n/a", 2020, 51.8, 2022, None, None),
    )


@pytest.fixture
def yearly_panel(given):
    """Write a small yearly panel.

    Cleaning drops the last row as a duplicate and imputes A's 2021 status and life expectancy (61).
    """
    given(
        LIFE_PANEL,
        "country year status life_expectancy adult_mortality bmi gdp",
        ("A", 2020, "Developing", "60", 100, 20.0, 100),
        ("A", 2021, "", "", None, 0.0, 0),
        ("A", 2022, "Developing", "62", 130, 25.0, 300),
        ("B", 2021, "Developed", "0", 0, 90.0, 999),
        ("B", 2022, "Developed", "80", 40, 25.0, 900),
        ("C", 2022, "Developing", "71", 85, None, 600),
        ("D", 2021, "Developing", "70.05", None, 30.0, None),
        ("E", 2022, "Developing", "0", None, None, 0),
        ("F", 2022, "Developing", "50", None, None, 0),
        ("A", 2021, "Developed", "99", 999, 99.0, 9999),
    )


def test_means_and_zero_handling(yearly_panel, expect):
    expect("life_by_year", (2020, 60.0), (2021, 65.53), (2022, 65.75))
    rows_with_bmi = [("A", 61.0, 15.0), ("B", 80.0, 25.0), ("D", 70.1, 30.0)]
    expect("life_vs_bmi", *rows_with_bmi, ("C", 71.0, None), ("F", 50.0, None))
    expect("life_vs_bmi_valid", *rows_with_bmi)
    expect(
        "life_vs_gdp",
        *[
            ("A", 61.0, 133.3),
            ("B", 40.0, 949.5),
            ("C", 71.0, 600.0),
            ("D", 70.1, None),
        ],
        *[("E", 0.0, 0.0), ("F", 50.0, 0.0)],
    )
    expect("life_by_status", ("Developing", 53.4), ("Developed", 40.0))
    expect("life_by_status_counts", ("Developing", 5, 53.4), ("Developed", 1, 40.0))


def test_medians_and_correlations(yearly_panel, expect):
    expected_splits = [(2020, 100.0, 1, 60.0, 1, 60.0), (2022, 600.0, 2, 75.5, 2, 66.5)]
    expect("life_gdp_median_split", *expected_splits)
    expect(
        "life_factor_correlations",
        *[
            (2020, "gdp", 1, None),
            (2020, "bmi", 1, None),
            (2020, "adult_mortality", 1, None),
        ],
        *[
            (2021, "gdp", 0, None),
            (2021, "bmi", 1, None),
            (2021, "adult_mortality", 0, None),
        ],
        *[
            (2022, "gdp", 3, 1.0),
            (2022, "bmi", 2, None),
            (2022, "adult_mortality", 3, -1.0),
        ],
    )


def test_time_series_with_custom_parameters(yearly_panel, expect):
    expected_rolling = [
        ("A", 2020, 100, 100),
        ("A", 2021, None, 100),
        ("A", 2022, 130, 230),
    ]
    expect("life_rolling_mortality", *expected_rolling, pattern="a%")
    expect("life_country_trends", ("A", 2, 1.0, 65.0), target_year=2025)
    expect("life_gdp_split", (2, 75.5, 4, 45.75), threshold=600)
    expect(
        "life_pandemic_mortality",
        ("A", 1, 100.0, 1, 130.0, 1.3, None, None),
        ("B", 1, 0.0, 1, 40.0, None, 0, True),
        ("C", 0, None, 1, 85.0, None, None, None),
        first_year=2022,
    )
    expect(
        "life_pandemic_mortality",
        ("A", 0, None, 1, 100.0, None, None, None),
        last_year=2020,
    )


def test_outlier_years(given, expect):
    life_expectancies = ["60.1", "6.1", "70.1", "60.1", "0", "", "61"]
    rows = [
        *(("A", 2010 + n, value) for n, value in enumerate(life_expectancies)),
        ("B", 1, "5"),
        ("B", 2, "80"),
    ]
    given(LIFE_PANEL, "country year life_expectancy", *rows)
    expect("life_outlier_years", (1, "A", 2011, 6.1, 60.1))
    expect(
        "life_outlier_years",
        (1, "A", 2011, 6.1, 60.1),
        (2, "A", 2012, 70.1, 60.1),
        distance=9,
    )


def test_status_spread_and_below_world_mean(yearly_panel, expect):
    expect(
        "life_status_spread",
        ("Developing", 4, 1, 50.0, 58.25, 65.55, 70.325, 71.0, 1000 / 3),
        ("Developed", 1, 1, 80.0, 80.0, 80.0, 80.0, 80.0, 900.0),
        long_life=71,
    )
    expect(
        "life_below_world_mean",
        ("A", 62.0, 300, 64.86, True, None, 1),
        ("B", 80.0, 900, 64.86, False, None, 0),
        ("C", 71.0, 600, 64.86, False, None, 0),
        ("D", None, None, 64.86, None, "no_row", 0),
        ("E", 0.0, 0, 64.86, None, "life_unknown", 1),
        ("F", 50.0, 0, 64.86, True, "gdp_unknown", 1),
    )
