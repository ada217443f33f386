"""Test approximate aggregations against exact values from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import run_sql, collect_tuples
from vitalpanel.epidemic import queries as epidemic
from vitalpanel.epidemic.sql import DOSES, HAS_KEY
from vitalpanel.longevity import estimates
from vitalpanel.longevity import queries as longevity
from vitalpanel.longevity.sql import STEPS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def inputs(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[tuple]) -> dict[tuple, tuple]:
    """Index rows by their first two columns, which must form a unique key."""
    rows_by_key = {row[:2]: row[2:] for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def assert_counts_approx_equal(estimated: list[tuple], exact: list[tuple]) -> None:
    estimated = index_by_key(estimated)
    exact = index_by_key(exact)
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == row_count
        assert list(estimated[key][1:]) == pytest.approx(distinct_counts, rel=0.03)


def assert_is_quantile(
    estimate: float, quantile: float, sorted_values: list[float]
) -> None:
    assert estimate in sorted_values
    assert bisect_left(sorted_values, estimate) <= (quantile + 0.003) * len(
        sorted_values
    )
    assert bisect_right(sorted_values, estimate) >= (quantile - 0.003) * len(
        sorted_values
    )


def test_countries_by_status(spark, inputs):
    exact_sql = """
        SELECT status, year, count(*), count(DISTINCT country) FROM life_panel
        WHERE country IS NOT NULL AND year IS NOT NULL AND status <> ''
        GROUP BY status, ROLLUP (year)
    """
    estimated_df = longevity.approx_countries_by_status(spark, inputs)
    assert_counts_approx_equal(
        collect_tuples(estimated_df), run_sql(exact_sql, inputs)[1]
    )


def test_distinct_counts_stay_within_tolerance_at_high_cardinality(spark):
    raw_df = spark.range(300_000).select(
        (col("id") % 200_000).cast("string").alias("country"),
        when(col("id") < 150_000, 2020).otherwise(2021).alias("year"),
        lit("s").alias("status"),
    )
    exact = [("s", year, 150_000, 150_000) for year in (2020, 2021)]
    exact.append(("s", None, 300_000, 200_000))
    assert_counts_approx_equal(
        collect_tuples(estimates.estimate_country_counts_by_status(raw_df)), exact
    )


def test_reporting_locations(spark, inputs):
    exact_sql = f"""
        SELECT continent, date_trunc('month', date)::DATE AS month, count(*),
               count(DISTINCT location), list_unique(flatten(list(list(location)) OVER to_date))
        FROM covid_vaccinations WHERE continent IS NOT NULL AND {HAS_KEY} AND {DOSES} > 0
        GROUP BY continent, month WINDOW to_date AS (PARTITION BY continent ORDER BY month)
    """
    estimated_df = epidemic.approx_reporting_locations(spark, inputs)
    assert_counts_approx_equal(
        collect_tuples(estimated_df), run_sql(exact_sql, inputs)[1]
    )


def test_gdp_quantiles(spark, inputs):
    exact = f"""{STEPS}
        SELECT year, unnest([10, 25, 50, 75, 90]), list(gdp ORDER BY gdp)
        FROM kept WHERE year IS NOT NULL AND gdp > 0 GROUP BY year
    """
    exact = index_by_key(run_sql(exact, inputs)[1])
    estimated = index_by_key(
        collect_tuples(longevity.approx_gdp_quantiles(spark, inputs))
    )
    assert estimated.keys() == exact.keys()
    for (year, percentile), (count, gdp) in estimated.items():
        (values,) = exact[year, percentile]
        assert count == len(values)
        assert_is_quantile(gdp, percentile / 100, values)


def test_incidence_percentiles(spark, inputs):
    exact = """
        SELECT continent, date_trunc('month', date)::DATE,
               list_sort(list(new_cases / population * 1000000))
        FROM covid_deaths
        WHERE continent IS NOT NULL AND date IS NOT NULL AND population > 0 AND new_cases >= 0
        GROUP BY ALL
    """
    exact = index_by_key(run_sql(exact, inputs)[1])
    estimated = index_by_key(
        collect_tuples(epidemic.approx_incidence_percentiles(spark, inputs))
    )
    assert estimated.keys() == exact.keys()
    for key, (count, *rates) in estimated.items():
        (values,) = exact[key]
        assert count == len(values)
        for rate, quantile in zip(rates, (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(rate, quantile, values)
