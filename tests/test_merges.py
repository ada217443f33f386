"""Tests for merging change feeds into stored panels: out-of-order feeds, restarts, input changes."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import month

from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    make_input_df,
    collect_tuples,
)
from vitalpanel.epidemic.panels import DAY_KEY
from vitalpanel.plans import epidemic_tables, life_updates, sql
from vitalpanel.sources.incremental import UpsertTable
from vitalpanel.sources.inputs import DEATHS, LIFE_CHANGES, LIFE_PANEL, REVISIONS
from vitalpanel.sources.warehouse import Warehouse

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)
SOME_DAY = date(2021, 1, 1)
REVISION_COLUMNS = "revision_id issued_at location date new_cases"
EDIT = "change_id issued_at change_kind row_id country year"


def read_output_table(spark, output_dir: str, name: str):
    return spark.table(f"{Warehouse(spark, output_dir).database}.{name}")


def overwrite_feed(
    spark, data_dir: str, source, columns: str, rows: list[tuple]
) -> None:
    make_input_df(spark, source, columns, rows).write.parquet(
        source.path(data_dir), mode="overwrite"
    )


def reset_mtimes(directory: str) -> None:
    for path in Path(directory).glob("*.parquet"):
        os.utime(path, (1e9, 1e9))


def test_revision_upsert_is_independent_of_feed_order(
    spark, awkward, awkward_dir, data_dir, output_dir, stop_at_commit
):
    feed_df = REVISIONS.read(spark, awkward_dir)
    in_first_batch = month("issued_at").between(3, 5)
    add_parquet_file(data_dir, DEATHS, awkward[DEATHS.name])

    feed_df.filter(in_first_batch).write.parquet(REVISIONS.path(data_dir))
    with stop_at_commit(epidemic_tables.PANEL_TABLE, after=1):
        epidemic_tables.covid_revision_upsert(spark, data_dir, output_dir)
    table = UpsertTable(
        spark, f"{output_dir}/{epidemic_tables.PANEL_TABLE}", feed_df.schema, DAY_KEY
    )
    unchanged_df = table.read().select(*DEATHS.columns)
    assert_matches_sql(unchanged_df, "FROM covid_deaths", awkward_dir)
    epidemic_tables.covid_revision_upsert(spark, data_dir, output_dir)

    for batch_df in (feed_df.filter(~in_first_batch), feed_df):
        batch_df.write.parquet(REVISIONS.path(data_dir), mode="overwrite")
        merged_df = epidemic_tables.covid_revision_upsert(spark, data_dir, output_dir)
        assert_matches_sql(merged_df, sql.COVID_REVISION_UPSERT, awkward_dir)
    null_keys_sql = (
        "SELECT DISTINCT * FROM covid_revisions WHERE location IS NULL OR date IS NULL"
    )
    quarantine_df = read_output_table(
        spark, output_dir, epidemic_tables.QUARANTINE_TABLE
    )
    assert_matches_sql(quarantine_df, null_keys_sql, awkward_dir)


def test_change_merge_is_independent_of_feed_order(
    spark, awkward, awkward_dir, data_dir, output_dir, stop_at_commit
):
    feed_df = LIFE_CHANGES.read(spark, awkward_dir)
    in_first_batch = month("issued_at").between(3, 5)
    add_parquet_file(data_dir, LIFE_PANEL, awkward[LIFE_PANEL.name])

    feed_df.filter(in_first_batch).write.parquet(LIFE_CHANGES.path(data_dir))
    with stop_at_commit(life_updates.RAW_TABLE, after=1):
        life_updates.life_changes_merge(spark, data_dir, output_dir)
    with stop_at_commit(life_updates.CLEAN_TABLE):
        life_updates.life_changes_merge(spark, data_dir, output_dir)
    backup_df = read_output_table(spark, output_dir, life_updates.BACKUP_TABLE)
    assert_matches_sql(backup_df, "FROM life_panel", awkward_dir)

    # The next feed contains the older changes and arrives before the first merge has completed.
    feed_df.filter(~in_first_batch).write.parquet(
        LIFE_CHANGES.path(data_dir), mode="overwrite"
    )
    with stop_at_commit(life_updates.CLEAN_TABLE, after=1):
        life_updates.life_changes_merge(spark, data_dir, output_dir)
    merged_df = life_updates.life_changes_merge(spark, data_dir, output_dir)
    assert_matches_sql(merged_df, sql.LIFE_CHANGES_MERGE, awkward_dir)
    invalid_changes_sql = """
        SELECT DISTINCT * FROM life_changes
        WHERE row_id IS NULL OR coalesce(change_kind, '') NOT IN ('upsert', 'delete')
    """
    quarantine_df = read_output_table(spark, output_dir, life_updates.QUARANTINE_TABLE)
    assert_matches_sql(quarantine_df, invalid_changes_sql, awkward_dir)


def test_revisions_are_preserved_when_input_panel_changes(spark, data_dir, output_dir):
    def merge(*revisions):
        overwrite_feed(spark, data_dir, REVISIONS, REVISION_COLUMNS, revisions)
        merged_df = epidemic_tables.covid_revision_upsert(spark, data_dir, output_dir)
        return sorted(collect_tuples(merged_df, "location", "new_cases"))

    base_row = {"date": SOME_DAY, "new_cases": 1}
    add_parquet_file(data_dir, DEATHS, [base_row | {"location": name} for name in "AB"])
    assert merge((1, LATE, "A", SOME_DAY, 100), (2, LATE, None, None, 0)) == [
        ("A", 100),
        ("B", 1),
    ]
    reset_mtimes(DEATHS.path(data_dir))
    assert merge((3, LATE, "B", SOME_DAY, 20), (4, LATE, "B", None, 0)) == [
        ("A", 100),
        ("B", 20),
    ]
    add_parquet_file(data_dir, DEATHS, [base_row | {"location": name} for name in "AC"])
    assert merge((5, EARLY, "A", SOME_DAY, 7)) == [("A", 100), ("B", 20), ("C", 1)]
    quarantine_df = read_output_table(
        spark, output_dir, epidemic_tables.QUARANTINE_TABLE
    )
    assert sorted(collect_tuples(quarantine_df, "revision_id")) == [(2,), (4,)]


def test_deletes_are_preserved_when_input_panel_changes(spark, data_dir, output_dir):
    def merge(*changes):
        overwrite_feed(spark, data_dir, LIFE_CHANGES, EDIT, changes)
        merged_df = life_updates.life_changes_merge(spark, data_dir, output_dir)
        return sorted(collect_tuples(merged_df, "row_id", "country"))

    add_parquet_file(
        data_dir, LIFE_PANEL, [{"row_id": n, "country": "-ABC"[n]} for n in (1, 2, 3)]
    )
    first_feed = [
        (1, LATE, "delete", 1, None, None),
        (2, LATE, "rename", 2, None, None),
    ]
    assert merge(*first_feed) == [(2, "B"), (3, "C")]
    reset_mtimes(LIFE_PANEL.path(data_dir))
    second_feed = [
        (3, LATE, "upsert", 2, None, 2020),
        (4, LATE, "delete", None, None, None),
    ]
    assert merge(*second_feed) == [(2, None), (3, "C")]
    add_parquet_file(data_dir, LIFE_PANEL, [{"row_id": 4, "country": "D"}])
    third_feed = [
        (5, EARLY, "upsert", 1, "A", 2020),
        (6, LATE, "delete", 2, None, None),
    ]
    assert merge(*third_feed) == [(3, "C"), (4, "D")]
    for table, column, expected_ids in [
        (life_updates.QUARANTINE_TABLE, "change_id", [2, 4]),
        (life_updates.BACKUP_TABLE, "row_id", [2, 3, 4]),
        (life_updates.RAW_TABLE, "row_id", [3, 4]),
    ]:
        assert sorted(
            collect_tuples(read_output_table(spark, output_dir, table), column)
        ) == [(n,) for n in expected_ids]


@pytest.mark.parametrize(
    ("job", "panel", "feed", "columns", "message"),
    [
        (
            epidemic_tables.covid_revision_upsert,
            DEATHS,
            REVISIONS,
            REVISION_COLUMNS,
            ("A", SOME_DAY, 5),
        ),
        (
            life_updates.life_changes_merge,
            LIFE_PANEL,
            LIFE_CHANGES,
            EDIT,
            ("upsert", 7, "A", 2020),
        ),
    ],
)
def test_single_row_merge_has_low_write_amplification(
    spark, medium_dir, data_dir, output_dir, job, panel, feed, columns, message
):
    panel.read(spark, medium_dir).write.parquet(panel.path(data_dir))
    output_sizes = []
    for feed_rows in ([], [(1, LATE, *message)]):
        overwrite_feed(spark, data_dir, feed, columns, feed_rows)
        job(spark, data_dir, output_dir)
        output_sizes.append(
            sum(path.stat().st_size for path in Path(output_dir).rglob("*.parquet"))
        )
    assert 0 < output_sizes[1] - output_sizes[0] < 0.05 * output_sizes[0]
