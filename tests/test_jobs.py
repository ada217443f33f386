"""Tests for batch job outputs and for job behaviour on interruption, restart and rerun."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    run_sql,
    settings,
    collect_tuples,
)
from vitalpanel.epidemic import sql as epidemic_sql
from vitalpanel.longevity import sql as longevity_sql
from vitalpanel.plans import epidemic_tables, life_cleaning, sql, studies, training
from vitalpanel.sources.inputs import (
    DEATHS,
    LIFE_PANEL,
    REVISIONS,
    VACCINATIONS,
    SchemaError,
)
from vitalpanel.sources.warehouse import Warehouse


def list_committed_tables(output_dir: str) -> list[str]:
    """Return sorted table names, with one entry per committed write."""
    return sorted(
        marker.parents[1].name for marker in Path(output_dir).glob("*/*/_COMMITTED")
    )


def test_cleaning_writes_clean_and_audit_tables(spark, awkward_dir, output_dir):
    life_cleaning.clean_panel(spark, awkward_dir, output_dir, "cleaning_test")
    assert_matches_sql(
        spark.table("cleaning_test.clean_panel"), sql.CLEAN_PANEL, awkward_dir
    )
    audit_sql = f"""
        SELECT count(*) AS row_count, 0 AS surplus_rows,
               count(*) FILTER (coalesce(status, '') = '') AS missing_statuses,
               count(*) - count(life_expectancy) AS missing_life_expectancies
        FROM ({sql.CLEAN_PANEL})
    """
    assert_matches_sql(
        spark.table("cleaning_test.clean_panel_audit"), audit_sql, awkward_dir
    )


def test_panel_with_duplicate_keys_is_not_published(spark, awkward_dir, output_dir):
    warehouse = Warehouse(spark, output_dir)
    raw_df = LIFE_PANEL.read(spark, awkward_dir)
    with pytest.raises(life_cleaning.AuditError):
        life_cleaning.write_audit_publish(warehouse, "panel", "tag", lambda: raw_df)
    assert warehouse.table("panel").tag is None


def test_in_place_cleaning_resumes_after_each_step(
    spark, awkward_dir, output_dir, stop_at_commit
):
    for steps_before_stop in (0, 1, 1, 1):
        with stop_at_commit(life_cleaning.RAW_TABLE, after=steps_before_stop):
            life_cleaning.life_clean_stored_table(spark, awkward_dir, output_dir)
    for _ in range(2):
        changes_df = life_cleaning.life_clean_stored_table(
            spark, awkward_dir, output_dir, "in_place"
        )
        assert_matches_sql(changes_df, sql.LIFE_CLEAN_STORED_TABLE, awkward_dir)
    assert list_committed_tables(output_dir).count(life_cleaning.RAW_TABLE) == 4
    assert_matches_sql(spark.table("in_place.life_panel"), sql.CLEAN_PANEL, awkward_dir)
    assert_matches_sql(
        spark.table("in_place.life_panel_backup"), "FROM life_panel", awkward_dir
    )


@pytest.mark.parametrize(
    ("study", "statements", "stop_at"),
    [
        (studies.life_study_run, longevity_sql, "life_vs_gdp"),
        (studies.covid_study_run, epidemic_sql, "covid_staged_dose_totals"),
    ],
)
def test_resumed_study_writes_each_output_exactly_once(
    spark, awkward_dir, output_dir, stop_at_commit, study, statements, stop_at
):
    with stop_at_commit(stop_at):
        study(spark, awkward_dir, output_dir)
    committed_tables = list_committed_tables(output_dir)
    assert len(committed_tables) > 10 and stop_at not in committed_tables

    database = f"resumed_{study.__name__}"
    row_counts = dict(collect_tuples(study(spark, awkward_dir, output_dir, database)))
    assert list_committed_tables(output_dir) == sorted(
        set(list_committed_tables(output_dir))
    )
    for name in row_counts:
        expected_sql = getattr(statements, name.upper(), None) or getattr(
            sql, name.upper()
        )
        assert_matches_sql(spark.table(f"{database}.{name}"), expected_sql, awkward_dir)


def test_sorted_output_is_ordered_across_files(spark, small_dir, output_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        studies.covid_study_run(spark, small_dir, output_dir)
    for name in ("covid_deaths_sorted", "covid_daily_counts", "covid_infection_rate"):
        files = sorted(Path(output_dir, name).glob("*/*.parquet"))
        rows = pq.read_table(files, columns=["location", "date"]).to_pylist()
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert len(files) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("study", "source", "column"),
    [
        (studies.life_study_run, LIFE_PANEL, "year"),
        (studies.covid_study_run, VACCINATIONS, "population"),
        (epidemic_tables.covid_clean_daily_panel, VACCINATIONS, "population"),
        (epidemic_tables.covid_staged_dose_totals, VACCINATIONS, "date"),
        (training.life_factor_regression, LIFE_PANEL, "bmi"),
        (training.life_status_classifier, LIFE_PANEL, "gdp"),
    ],
)
@pytest.mark.parametrize("fault", ["missing", "string"])
def test_job_validates_input_schema_before_writing(
    spark, small_dir, data_dir, output_dir, study, source, column, fault
):
    add_parquet_file(data_dir, DEATHS, [])
    df = source.read(spark, small_dir)
    invalid_df = (
        df.drop(column) if fault == "missing" else df.withColumn(column, lit("1"))
    )
    invalid_df.write.parquet(source.path(data_dir))
    with pytest.raises(SchemaError, match=f"{column} should be .* but is {fault}"):
        study(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def test_incremental_refresh_keeps_one_history_row_per_month(
    spark, data_dir, output_dir
):
    row = {"continent": "North", "location": "A", "date": datetime(2021, 1, 1).date()}
    add_parquet_file(data_dir, DEATHS, [row | {"new_cases": 10, "new_deaths": 1}] * 2)
    revisions = {
        3: {"new_cases": 8, "new_deaths": 0},
        1: {"new_cases": 5},
        2: {"new_cases": 0},
    }
    revisions |= {5: {"new_cases": -1}, 6: {"new_cases": None}}
    for month, revised_values in revisions.items():
        metadata = {"revision_id": month, "issued_at": datetime(2021, month, 9)}
        add_parquet_file(data_dir, REVISIONS, [row | revised_values | metadata])
        if month in (1, 6):
            history_df = epidemic_tables.covid_global_totals_refresh(
                spark, data_dir, output_dir
            )
    assert [
        (month.month, *totals) for month, *totals in sorted(collect_tuples(history_df))
    ] == [
        (1, 5, None, None),
        (2, None, None, None),
        (3, 8, 0, 0.0),
        (5, None, None, None),
        (6, None, None, None),
    ]
    assert sorted(collect_tuples(history_df)) == sorted(
        run_sql(sql.COVID_GLOBAL_TOTALS_REFRESH, data_dir)[1]
    )


def test_staging_table_has_declared_types_and_aggregates(
    spark, awkward_dir, output_dir
):
    epidemic_tables.covid_staged_dose_totals(
        spark, awkward_dir, output_dir, "doses_test"
    )
    staged_df = spark.table("doses_test.staged_daily_doses")
    expected_types = [
        "string",
        "string",
        "timestamp_ntz",
        "decimal(19,0)",
        "decimal(19,0)",
        "bigint",
    ]
    assert [data_type for _, data_type in staged_df.dtypes] == expected_types
    expected_sql = f"""
        SELECT d.continent, location, date::TIMESTAMP AS date, d.population,
               min(doses) AS new_vaccinations, sum(doses) AS total_vaccines
        FROM covid_deaths d
        JOIN (SELECT *, {epidemic_sql.DOSES} AS doses FROM covid_vaccinations) v
            USING (location, date)
        GROUP BY d.continent, location, d.date, d.population, v.new_vaccinations
    """
    assert_matches_sql(staged_df, expected_sql, awkward_dir)


def test_view_is_not_published_when_input_column_is_missing(spark, small_dir, data_dir):
    df = VACCINATIONS.read(spark, small_dir).drop("people_vaccinated")
    df.write.parquet(VACCINATIONS.path(data_dir))
    with pytest.raises(
        SchemaError, match="people_vaccinated should be string but is missing"
    ):
        epidemic_tables.covid_vaccinated_by_rollup(spark, data_dir)


def test_staging_preserves_max_bigint_values(spark, data_dir):
    max_bigint = 2**63 - 1
    for day, population, doses in [
        (1, 10**18, "5"),
        (2, None, "7"),
        (3, max_bigint, str(max_bigint)),
    ]:
        row = {
            "continent": "North",
            "location": "A",
            "date": datetime(2021, 1, day).date(),
        }
        add_parquet_file(data_dir, DEATHS, [row | {"population": population}])
        add_parquet_file(data_dir, VACCINATIONS, [row | {"new_vaccinations": doses}])
    totals_df = epidemic_tables.covid_staged_dose_totals(spark, data_dir)
    assert collect_tuples(totals_df) == [
        ("A", max_bigint, max_bigint),
        ("A", None, 7),
        ("A", 10**18, 5),
    ]


def test_daily_table_is_overwritten_on_rerun_and_rejects_duplicate_days(
    spark, monkeypatch, data_dir, output_dir
):
    def append_day_and_run(day: int):
        row = {
            "continent": "North",
            "location": "A",
            "date": datetime(2021, 1, day).date(),
        }
        add_parquet_file(data_dir, DEATHS, [row])
        add_parquet_file(data_dir, VACCINATIONS, [row])
        return epidemic_tables.covid_clean_daily_panel(
            spark, data_dir, output_dir, "daily_test"
        )

    assert [append_day_and_run(day).count() for day in (1, 3)] == [1, 3]
    monkeypatch.setattr(
        epidemic_tables.cleaning, "daily_panel", lambda deaths_df, _: deaths_df
    )
    with pytest.raises(life_cleaning.AuditError):
        append_day_and_run(3)
    assert (
        spark.table("daily_test.clean_daily_panel").filter("NOT reported").count() == 1
    )
